SELECT id, (('0x' || substr(md5('fold:13:' || id::VARCHAR), 1, 8))::BIGINT % 5)::INTEGER AS fold
FROM (SELECT DISTINCT * FROM nucleus_measurements WHERE id IS NOT NULL)
WHERE ('0x' || substr(md5('split:13:' || id::VARCHAR), 1, 8))::BIGINT % 10000 < 7000
