SELECT *
FROM nucleus_measurements
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY id
  ORDER BY
    measured_at DESC NULLS LAST,
    received_at DESC NULLS LAST,
    diagnosis DESC NULLS LAST,
    radius_mean DESC NULLS LAST,
    texture_mean DESC NULLS LAST,
    perimeter_mean DESC NULLS LAST,
    area_mean DESC NULLS LAST,
    smoothness_mean DESC NULLS LAST,
    compactness_mean DESC NULLS LAST,
    concavity_mean DESC NULLS LAST,
    concavepoints_mean DESC NULLS LAST,
    symmetry_mean DESC NULLS LAST,
    fractal_dimension_mean DESC NULLS LAST,
    radius_se DESC NULLS LAST,
    texture_se DESC NULLS LAST,
    perimeter_se DESC NULLS LAST,
    area_se DESC NULLS LAST,
    smoothness_se DESC NULLS LAST,
    compactness_se DESC NULLS LAST,
    concavity_se DESC NULLS LAST,
    concavepoints_se DESC NULLS LAST,
    symmetry_se DESC NULLS LAST,
    fractal_dimension_se DESC NULLS LAST,
    radius_worst DESC NULLS LAST,
    texture_worst DESC NULLS LAST,
    perimeter_worst DESC NULLS LAST,
    area_worst DESC NULLS LAST,
    smoothness_worst DESC NULLS LAST,
    compactness_worst DESC NULLS LAST,
    concavity_worst DESC NULLS LAST,
    concavepoints_worst DESC NULLS LAST,
    symmetry_worst DESC NULLS LAST,
    fractal_dimension_worst DESC NULLS LAST,
    clinic_id DESC NULLS LAST,
    source_file DESC NULLS LAST,
    note DESC NULLS LAST
) = 1
