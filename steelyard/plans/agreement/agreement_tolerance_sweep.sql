WITH items AS (
    SELECT a.dt_created::DATE AS report_date, abs(max(a.netto_weight) - max(b.netto_weight)) AS gap
    FROM weighings a JOIN weighings b USING (element_id, mode_code)
    WHERE mode_code = 3 AND a.scale_no = 48 AND b.scale_no = 49
    GROUP BY report_date, element_id HAVING gap IS NOT NULL
), trials AS (
    SELECT *, (unnest(range(21)) * 0.5)::DECIMAL(3, 1) AS allowed_diff FROM items
)
SELECT report_date, allowed_diff, count(*) AS compared,
    count(*) FILTER (gap <= allowed_diff) AS matched,
    (100000 * matched // compared * 0.001)::DECIMAL(10, 2) AS percent_matched
FROM trials GROUP BY report_date, allowed_diff
