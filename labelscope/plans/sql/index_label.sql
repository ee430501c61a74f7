WITH counts AS (
  SELECT (CASE WHEN diagnosis = 'M' THEN 1 ELSE 0 END)::INTEGER AS nlabel, count(*)::BIGINT AS n_rows
  FROM (SELECT DISTINCT * FROM nucleus_measurements WHERE id IS NOT NULL) GROUP BY 1
)
SELECT nlabel, n_rows, (row_number() OVER (ORDER BY n_rows DESC, nlabel::VARCHAR) - 1)::DOUBLE AS label FROM counts
