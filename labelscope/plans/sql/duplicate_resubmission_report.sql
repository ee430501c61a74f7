WITH per_row AS (
  SELECT *, count(*) AS copies FROM nucleus_measurements GROUP BY ALL
),
per_content AS (
  SELECT source_file, sum(copies) AS rows, count(*) AS distinct_rows
  FROM per_row
  GROUP BY id, diagnosis, radius_mean, texture_mean, perimeter_mean, area_mean, smoothness_mean, compactness_mean, concavity_mean, concavepoints_mean, symmetry_mean, fractal_dimension_mean, radius_se, texture_se, perimeter_se, area_se, smoothness_se, compactness_se, concavity_se, concavepoints_se, symmetry_se, fractal_dimension_se, radius_worst, texture_worst, perimeter_worst, area_worst, smoothness_worst, compactness_worst, concavity_worst, concavepoints_worst, symmetry_worst, fractal_dimension_worst, clinic_id, measured_at, source_file, note
)
SELECT source_file,
       sum(rows)::BIGINT AS n_rows,
       (sum(rows) - sum(distinct_rows))::BIGINT AS n_exact_repeats,
       (sum(distinct_rows) - count(*))::BIGINT AS n_resends
FROM per_content GROUP BY source_file
