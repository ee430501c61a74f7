WITH long AS (
  SELECT * FROM (SELECT * EXCLUDE (id, diagnosis, clinic_id, measured_at, received_at, source_file, note) FROM nucleus_measurements) UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(*)))
)
SELECT feature,
       count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE v IS NULL)::BIGINT AS n_null,
       count(*) FILTER (WHERE isnan(v))::BIGINT AS n_nan,
       count(*) FILTER (WHERE v IS NOT NULL AND NOT isnan(v))::BIGINT AS n_valid
FROM long GROUP BY feature
