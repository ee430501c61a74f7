WITH pairs AS (
  SELECT a.run_id, a.algorithm AS algorithm_a, b.algorithm AS algorithm_b,
         count(*) AS n_rows,
         count(*) FILTER (WHERE a.prediction = a.label AND b.prediction <> b.label) AS n_only_a,
         count(*) FILTER (WHERE a.prediction <> a.label AND b.prediction = b.label) AS n_only_b
  FROM model_scores a JOIN model_scores b ON a.run_id = b.run_id AND a.id = b.id AND a.algorithm < b.algorithm
  GROUP BY ALL
),
tested AS (
  SELECT *, CASE WHEN n_only_a + n_only_b > 0
                 THEN CAST((n_only_a - n_only_b) * (n_only_a - n_only_b) AS DOUBLE) / (n_only_a + n_only_b) END AS statistic
  FROM pairs
)
SELECT *, coalesce(statistic > 3.841, false) AS is_different FROM tested
