SELECT n_rows, n_distinct_rows, n_rows > n_distinct_rows AS has_duplicates
FROM (SELECT (SELECT count(*) FROM nucleus_measurements)::BIGINT AS n_rows,
             (SELECT count(*) FROM (SELECT DISTINCT * FROM nucleus_measurements))::BIGINT AS n_distinct_rows)
