SELECT * FROM nucleus_measurements WHERE id IS NULL
