SELECT diagnosis, texture_mean, perimeter_mean, area_mean, smoothness_mean, compactness_mean,
       concavity_mean, concavepoints_mean, symmetry_mean, fractal_dimension_mean
FROM nucleus_measurements
