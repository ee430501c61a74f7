SELECT count(*)::BIGINT AS n_rows FROM nucleus_measurements
