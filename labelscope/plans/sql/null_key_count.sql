SELECT count(*) FILTER (WHERE id IS NULL)::BIGINT AS n_null_keys FROM nucleus_measurements
