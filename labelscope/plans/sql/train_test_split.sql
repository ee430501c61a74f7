SELECT id, CASE WHEN ('0x' || substr(md5('split:13:' || id::VARCHAR), 1, 8))::BIGINT % 10000 < 7000 THEN 'train' ELSE 'test' END AS split
FROM (SELECT DISTINCT * FROM nucleus_measurements WHERE id IS NOT NULL)
