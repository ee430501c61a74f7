SELECT * FROM nucleus_measurements
