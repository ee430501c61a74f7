SELECT diagnosis, count(*)::BIGINT AS n_rows,
       (CASE WHEN diagnosis = 'M' THEN 1 ELSE 0 END)::INTEGER AS nlabel,
       coalesce(diagnosis IN ('M', 'B'), false) AS is_expected
FROM nucleus_measurements GROUP BY diagnosis
