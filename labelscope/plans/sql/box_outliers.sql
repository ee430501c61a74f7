WITH clean AS (SELECT DISTINCT * FROM nucleus_measurements WHERE id IS NOT NULL),
long AS (
  SELECT * FROM (SELECT * EXCLUDE (clinic_id, measured_at, received_at, source_file, note) FROM clean)
  UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS(* EXCLUDE (id, diagnosis))))
),
vals AS (SELECT id, diagnosis AS cls, feature, raw AS v FROM long WHERE diagnosis IS NOT NULL AND raw IS NOT NULL AND NOT isnan(raw)),
srt AS (SELECT cls, feature, count(*) AS n, list_sort(list(v)) AS vs FROM vals GROUP BY cls, feature),
q AS (SELECT cls, feature, (CASE WHEN ceil((0.25 * (n - 1)))::BIGINT = floor((0.25 * (n - 1)))::BIGINT OR vs[floor((0.25 * (n - 1)))::BIGINT + 1] = vs[ceil((0.25 * (n - 1)))::BIGINT + 1] THEN vs[floor((0.25 * (n - 1)))::BIGINT + 1] ELSE (ceil((0.25 * (n - 1)))::BIGINT - (0.25 * (n - 1))) * vs[floor((0.25 * (n - 1)))::BIGINT + 1] + ((0.25 * (n - 1)) - floor((0.25 * (n - 1)))::BIGINT) * vs[ceil((0.25 * (n - 1)))::BIGINT + 1] END) AS q1, (CASE WHEN ceil((0.75 * (n - 1)))::BIGINT = floor((0.75 * (n - 1)))::BIGINT OR vs[floor((0.75 * (n - 1)))::BIGINT + 1] = vs[ceil((0.75 * (n - 1)))::BIGINT + 1] THEN vs[floor((0.75 * (n - 1)))::BIGINT + 1] ELSE (ceil((0.75 * (n - 1)))::BIGINT - (0.75 * (n - 1))) * vs[floor((0.75 * (n - 1)))::BIGINT + 1] + ((0.75 * (n - 1)) - floor((0.75 * (n - 1)))::BIGINT) * vs[ceil((0.75 * (n - 1)))::BIGINT + 1] END) AS q3 FROM srt),
f AS (SELECT cls, feature, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT id, cls, feature, v AS value,
       CASE WHEN v < lo THEN 'low' ELSE 'high' END AS side
FROM vals JOIN f USING (cls, feature)
WHERE v < lo OR v > hi
