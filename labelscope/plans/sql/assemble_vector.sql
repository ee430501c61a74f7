SELECT id, [radius_mean, texture_mean, perimeter_mean, area_mean, smoothness_mean, compactness_mean, concavity_mean, concavepoints_mean, symmetry_mean, fractal_dimension_mean, radius_se, texture_se, perimeter_se, area_se, smoothness_se, compactness_se, concavity_se, concavepoints_se, symmetry_se, fractal_dimension_se, radius_worst, texture_worst, perimeter_worst, area_worst, smoothness_worst, compactness_worst, concavity_worst, concavepoints_worst, symmetry_worst, fractal_dimension_worst] AS features
FROM (SELECT DISTINCT * FROM nucleus_measurements WHERE id IS NOT NULL)
WHERE radius_mean IS NOT NULL AND NOT isnan(radius_mean) AND texture_mean IS NOT NULL AND NOT isnan(texture_mean) AND perimeter_mean IS NOT NULL AND NOT isnan(perimeter_mean) AND area_mean IS NOT NULL AND NOT isnan(area_mean) AND smoothness_mean IS NOT NULL AND NOT isnan(smoothness_mean) AND compactness_mean IS NOT NULL AND NOT isnan(compactness_mean) AND concavity_mean IS NOT NULL AND NOT isnan(concavity_mean) AND concavepoints_mean IS NOT NULL AND NOT isnan(concavepoints_mean) AND symmetry_mean IS NOT NULL AND NOT isnan(symmetry_mean) AND fractal_dimension_mean IS NOT NULL AND NOT isnan(fractal_dimension_mean) AND radius_se IS NOT NULL AND NOT isnan(radius_se) AND texture_se IS NOT NULL AND NOT isnan(texture_se) AND perimeter_se IS NOT NULL AND NOT isnan(perimeter_se) AND area_se IS NOT NULL AND NOT isnan(area_se) AND smoothness_se IS NOT NULL AND NOT isnan(smoothness_se) AND compactness_se IS NOT NULL AND NOT isnan(compactness_se) AND concavity_se IS NOT NULL AND NOT isnan(concavity_se) AND concavepoints_se IS NOT NULL AND NOT isnan(concavepoints_se) AND symmetry_se IS NOT NULL AND NOT isnan(symmetry_se) AND fractal_dimension_se IS NOT NULL AND NOT isnan(fractal_dimension_se) AND radius_worst IS NOT NULL AND NOT isnan(radius_worst) AND texture_worst IS NOT NULL AND NOT isnan(texture_worst) AND perimeter_worst IS NOT NULL AND NOT isnan(perimeter_worst) AND area_worst IS NOT NULL AND NOT isnan(area_worst) AND smoothness_worst IS NOT NULL AND NOT isnan(smoothness_worst) AND compactness_worst IS NOT NULL AND NOT isnan(compactness_worst) AND concavity_worst IS NOT NULL AND NOT isnan(concavity_worst) AND concavepoints_worst IS NOT NULL AND NOT isnan(concavepoints_worst) AND symmetry_worst IS NOT NULL AND NOT isnan(symmetry_worst) AND fractal_dimension_worst IS NOT NULL AND NOT isnan(fractal_dimension_worst)
