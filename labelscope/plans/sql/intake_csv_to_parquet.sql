WITH classified AS (
  SELECT file_id, file_name, line_no, line, text, split_part(text, ',', 1) AS first_field,
         len(string_split(text, ',')) AS width,
         CASE WHEN text = '' THEN 'blank' WHEN split_part(text, ',', 1) = 'id' THEN 'header' ELSE 'data' END AS kind
  FROM (SELECT *, regexp_replace(line, '\r$', '') AS text FROM intake_csv_lines)
),
typed AS (
  SELECT CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS id, NULLIF(f[2], '') AS diagnosis, TRY_CAST(NULLIF(f[3], '') AS DOUBLE) AS radius_mean, TRY_CAST(NULLIF(f[4], '') AS DOUBLE) AS texture_mean, TRY_CAST(NULLIF(f[5], '') AS DOUBLE) AS perimeter_mean, TRY_CAST(NULLIF(f[6], '') AS DOUBLE) AS area_mean, TRY_CAST(NULLIF(f[7], '') AS DOUBLE) AS smoothness_mean, TRY_CAST(NULLIF(f[8], '') AS DOUBLE) AS compactness_mean, TRY_CAST(NULLIF(f[9], '') AS DOUBLE) AS concavity_mean, TRY_CAST(NULLIF(f[10], '') AS DOUBLE) AS concavepoints_mean, TRY_CAST(NULLIF(f[11], '') AS DOUBLE) AS symmetry_mean, TRY_CAST(NULLIF(f[12], '') AS DOUBLE) AS fractal_dimension_mean, TRY_CAST(NULLIF(f[13], '') AS DOUBLE) AS radius_se, TRY_CAST(NULLIF(f[14], '') AS DOUBLE) AS texture_se, TRY_CAST(NULLIF(f[15], '') AS DOUBLE) AS perimeter_se, TRY_CAST(NULLIF(f[16], '') AS DOUBLE) AS area_se, TRY_CAST(NULLIF(f[17], '') AS DOUBLE) AS smoothness_se, TRY_CAST(NULLIF(f[18], '') AS DOUBLE) AS compactness_se, TRY_CAST(NULLIF(f[19], '') AS DOUBLE) AS concavity_se, TRY_CAST(NULLIF(f[20], '') AS DOUBLE) AS concavepoints_se, TRY_CAST(NULLIF(f[21], '') AS DOUBLE) AS symmetry_se, TRY_CAST(NULLIF(f[22], '') AS DOUBLE) AS fractal_dimension_se, TRY_CAST(NULLIF(f[23], '') AS DOUBLE) AS radius_worst, TRY_CAST(NULLIF(f[24], '') AS DOUBLE) AS texture_worst, TRY_CAST(NULLIF(f[25], '') AS DOUBLE) AS perimeter_worst, TRY_CAST(NULLIF(f[26], '') AS DOUBLE) AS area_worst, TRY_CAST(NULLIF(f[27], '') AS DOUBLE) AS smoothness_worst, TRY_CAST(NULLIF(f[28], '') AS DOUBLE) AS compactness_worst, TRY_CAST(NULLIF(f[29], '') AS DOUBLE) AS concavity_worst, TRY_CAST(NULLIF(f[30], '') AS DOUBLE) AS concavepoints_worst, TRY_CAST(NULLIF(f[31], '') AS DOUBLE) AS symmetry_worst, TRY_CAST(NULLIF(f[32], '') AS DOUBLE) AS fractal_dimension_worst
  FROM (SELECT string_split(text, ',') AS f FROM classified WHERE kind = 'data')
)
SELECT *, (CASE WHEN diagnosis = 'M' THEN 1 ELSE 0 END)::INTEGER AS nlabel
FROM (SELECT DISTINCT * FROM typed WHERE id IS NOT NULL)
