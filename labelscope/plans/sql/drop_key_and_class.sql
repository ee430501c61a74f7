SELECT * EXCLUDE (id, diagnosis, clinic_id, measured_at, received_at, source_file, note) FROM nucleus_measurements
