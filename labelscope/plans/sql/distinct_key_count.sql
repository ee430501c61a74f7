SELECT count(*)::BIGINT AS n_keys FROM (SELECT DISTINCT id FROM nucleus_measurements)
