WITH counts AS (
  SELECT run_id, algorithm, count(*) AS n, count(*) FILTER (WHERE label = prediction) AS hits,
         count(*) FILTER (WHERE label = 0.0) AS s0, count(*) FILTER (WHERE prediction = 0.0) AS p0,
         count(*) FILTER (WHERE label = 0.0 AND prediction = 0.0) AS tp0,
         count(*) FILTER (WHERE label = 1.0) AS s1, count(*) FILTER (WHERE prediction = 1.0) AS p1,
         count(*) FILTER (WHERE label = 1.0 AND prediction = 1.0) AS tp1
  FROM model_scores GROUP BY run_id, algorithm
),
metrics AS (
  SELECT run_id, algorithm,
         (CASE WHEN s0 > 0 THEN s0 / n * (CASE WHEN s0 + p0 > 0 THEN 2 * tp0 / (s0 + p0) ELSE 0.0 END) ELSE 0.0 END)
       + (CASE WHEN s1 > 0 THEN s1 / n * (CASE WHEN s1 + p1 > 0 THEN 2 * tp1 / (s1 + p1) ELSE 0.0 END) ELSE 0.0 END) AS f1,
         hits / n AS accuracy,
         (CASE WHEN s0 > 0 THEN s0 / n * (tp0 / s0) ELSE 0.0 END) + (CASE WHEN s1 > 0 THEN s1 / n * (tp1 / s1) ELSE 0.0 END) AS recall,
         (CASE WHEN s0 > 0 THEN s0 / n * (CASE WHEN p0 > 0 THEN tp0 / p0 ELSE 0.0 END) ELSE 0.0 END)
       + (CASE WHEN s1 > 0 THEN s1 / n * (CASE WHEN p1 > 0 THEN tp1 / p1 ELSE 0.0 END) ELSE 0.0 END) AS precision
  FROM counts
)
SELECT run_id, algorithm, list_transform([accuracy], lambda x: CASE WHEN x IS NULL OR isnan(x) OR isinf(x) THEN x WHEN abs(x) < 1e-15 THEN 0.0 WHEN floor(log10(abs(x))) <= 5 THEN floor(x * pow(10, 5 - floor(log10(abs(x)))) + 0.5) / pow(10, 5 - floor(log10(abs(x)))) ELSE floor(x / pow(10, floor(log10(abs(x))) - 5) + 0.5) * pow(10, floor(log10(abs(x))) - 5) END)[1] AS accuracy FROM metrics
