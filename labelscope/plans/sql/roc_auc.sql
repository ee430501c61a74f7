WITH ranked AS (
  SELECT run_id, algorithm, label,
         rank() OVER (PARTITION BY run_id, algorithm ORDER BY score) AS rk,
         count(*) OVER (PARTITION BY run_id, algorithm, score) AS ties
  FROM model_scores
),
aucs AS (
  SELECT run_id, algorithm,
         CASE WHEN count(*) FILTER (WHERE label = 1.0) > 0 AND count(*) FILTER (WHERE label = 0.0) > 0
              THEN (sum(CASE WHEN label = 1.0 THEN rk + (ties - 1) / 2.0 ELSE 0 END)
                    - count(*) FILTER (WHERE label = 1.0) * (count(*) FILTER (WHERE label = 1.0) + 1) / 2.0)
                   / (count(*) FILTER (WHERE label = 1.0) * count(*) FILTER (WHERE label = 0.0)) END AS auc
  FROM ranked GROUP BY run_id, algorithm
)
SELECT run_id, algorithm, list_transform([auc], lambda x: CASE WHEN x IS NULL OR isnan(x) OR isinf(x) THEN x WHEN abs(x) < 1e-15 THEN 0.0 WHEN floor(log10(abs(x))) <= 5 THEN floor(x * pow(10, 5 - floor(log10(abs(x)))) + 0.5) / pow(10, 5 - floor(log10(abs(x)))) ELSE floor(x / pow(10, floor(log10(abs(x))) - 5) + 0.5) * pow(10, floor(log10(abs(x))) - 5) END)[1] AS auc FROM aucs
