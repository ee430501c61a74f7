WITH classified AS (
  SELECT file_id, file_name, line_no, line, text, split_part(text, ',', 1) AS first_field,
         len(string_split(text, ',')) AS width,
         CASE WHEN text = '' THEN 'blank' WHEN split_part(text, ',', 1) = 'id' THEN 'header' ELSE 'data' END AS kind
  FROM (SELECT *, regexp_replace(line, '\r$', '') AS text FROM intake_csv_lines)
)
SELECT file_id, file_name,
       count(*)::BIGINT AS n_lines,
       count(*) FILTER (WHERE kind = 'blank')::BIGINT AS n_blank,
       count(*) FILTER (WHERE kind = 'header')::BIGINT AS n_header,
       count(*) FILTER (WHERE kind = 'data')::BIGINT AS n_data,
       count(*) FILTER (WHERE kind = 'data' AND width <> 33)::BIGINT AS n_wrong_width,
       count(*) FILTER (WHERE kind = 'data' AND NOT (regexp_full_match(first_field, '-?[0-9]+') AND TRY_CAST(first_field AS INTEGER) IS NOT NULL))::BIGINT AS n_bad_id,
       (count(*) FILTER (WHERE kind = 'data') - count(DISTINCT CASE WHEN kind = 'data' THEN text END))::BIGINT AS n_repeated
FROM classified GROUP BY file_id, file_name
