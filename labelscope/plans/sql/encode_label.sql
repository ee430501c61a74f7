SELECT id, diagnosis, (CASE WHEN diagnosis = 'M' THEN 1 ELSE 0 END)::INTEGER AS nlabel FROM nucleus_measurements
