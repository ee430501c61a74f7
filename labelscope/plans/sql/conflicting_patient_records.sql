WITH per_row AS (
  SELECT *, count(*) AS copies FROM nucleus_measurements WHERE id IS NOT NULL GROUP BY ALL
)
SELECT id, sum(copies)::BIGINT AS n_rows, count(*)::BIGINT AS n_distinct_rows,
       count(DISTINCT diagnosis)::BIGINT AS n_labels
FROM per_row GROUP BY id HAVING count(*) >= 2
