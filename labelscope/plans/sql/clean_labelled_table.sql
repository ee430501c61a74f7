SELECT *, (CASE WHEN diagnosis = 'M' THEN 1 ELSE 0 END)::INTEGER AS nlabel
FROM (SELECT DISTINCT * FROM nucleus_measurements WHERE id IS NOT NULL)
