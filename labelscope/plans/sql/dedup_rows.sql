SELECT DISTINCT * FROM nucleus_measurements
