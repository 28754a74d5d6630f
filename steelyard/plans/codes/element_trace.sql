WITH arrivals AS (
    SELECT element_id, scale_no, min(dt_created) AS arrived FROM weighings GROUP BY ALL
), routes AS (
    SELECT element_id, string_agg(scale_no::VARCHAR, '>' ORDER BY arrived, scale_no) AS route
    FROM arrivals GROUP BY element_id
), codes AS (
    SELECT element_id, first(matrix_karkas ORDER BY dt_created DESC, matrix_karkas DESC) AS code
    FROM carcasses WHERE matrix_karkas IS NOT NULL GROUP BY element_id
)
SELECT element_id, count(DISTINCT weighing_id) AS weighing_count,
    min(dt_created) AS first_seen, max(dt_created) AS last_seen, route,
    max(netto_weight) FILTER (mode_code = 3 AND scale_no = 22) AS weight_22,
    max(netto_weight) FILTER (mode_code = 3 AND scale_no = 26) AS weight_26,
    max(netto_weight) FILTER (mode_code = 3 AND scale_no = 27) AS weight_27,
    max(netto_weight) FILTER (mode_code = 3 AND scale_no = 48) AS weight_48,
    max(netto_weight) FILTER (mode_code = 3 AND scale_no = 49) AS weight_49,
    code AS matrix_karkas
FROM weighings JOIN routes USING (element_id) LEFT JOIN codes USING (element_id)
GROUP BY element_id, route, code
