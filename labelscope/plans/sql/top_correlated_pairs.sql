WITH clean AS (
  SELECT row_number() OVER () AS rid, *
  FROM (SELECT DISTINCT * FROM nucleus_measurements WHERE id IS NOT NULL)
),
long AS (
  SELECT * FROM (SELECT * EXCLUDE (id, diagnosis, clinic_id, measured_at, received_at, source_file, note) FROM clean) UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS(* EXCLUDE (rid))))
),
vals AS (SELECT rid, feature, CASE WHEN isnan(raw) THEN NULL ELSE raw END AS v FROM long),
pairs AS (
  SELECT a.feature AS feature_a, b.feature AS feature_b,
         count(*) FILTER (WHERE a.v IS NOT NULL AND b.v IS NOT NULL) AS n,
         corr(a.v, b.v) AS r,
         stddev_samp(a.v) FILTER (WHERE b.v IS NOT NULL) AS sa,
         stddev_samp(b.v) FILTER (WHERE a.v IS NOT NULL) AS sb
  FROM vals a JOIN vals b USING (rid)
  WHERE a.feature < b.feature
  GROUP BY 1, 2
),
valid AS (
  SELECT feature_a, feature_b, greatest(-1.0, least(1.0, r)) AS r FROM pairs
  WHERE n >= 2 AND sa > 0 AND sb > 0 AND NOT isnan(r)
),
ranked AS (SELECT row_number() OVER (ORDER BY abs(r) DESC, feature_a, feature_b) AS rank, * FROM valid)
SELECT rank::INTEGER AS rank, feature_a, feature_b, list_transform([r], lambda x: CASE WHEN x IS NULL OR isnan(x) OR isinf(x) THEN x WHEN abs(x) < 1e-15 THEN 0.0 WHEN floor(log10(abs(x))) <= 5 THEN floor(x * pow(10, 5 - floor(log10(abs(x)))) + 0.5) / pow(10, 5 - floor(log10(abs(x)))) ELSE floor(x / pow(10, floor(log10(abs(x))) - 5) + 0.5) * pow(10, floor(log10(abs(x))) - 5) END)[1] AS r
FROM ranked WHERE rank <= 10
