SELECT * FROM nucleus_measurements WHERE diagnosis = 'M'
