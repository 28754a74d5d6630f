WITH weights AS (
    SELECT dt_created::DATE AS report_date, element_id, scale_no, max(netto_weight) AS weight
    FROM weighings WHERE mode_code = 3 AND netto_weight IS NOT NULL GROUP BY ALL
)
SELECT report_date, a.scale_no AS scale_a, b.scale_no AS scale_b, count(*) AS compared,
    count(*) FILTER (abs(a.weight - b.weight) <= 5) AS matched,
    (100000 * matched // compared * 0.001)::DECIMAL(10, 2) AS percent_matched,
    ((1000 * sum(a.weight - b.weight))::BIGINT // compared * 0.001)::DECIMAL(11, 2) AS mean_diff
FROM weights a JOIN weights b USING (report_date, element_id)
WHERE a.scale_no < b.scale_no GROUP BY report_date, scale_a, scale_b
