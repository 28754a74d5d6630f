SELECT element_id,
    min(dt_created) AS first_export,
    max(dt_created) AS last_export,
    count(*) AS export_count,
    first(code ORDER BY dt_created DESC, code DESC) FILTER (code IS NOT NULL) AS matrix_karkas,
    max(dt_created) FILTER (code IS NOT NULL) AS coded_at
FROM (SELECT DISTINCT element_id, matrix_karkas AS code, dt_created FROM carcasses)
WHERE element_id IS NOT NULL GROUP BY element_id
