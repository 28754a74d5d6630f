WITH counts AS (
    SELECT dt_created::DATE AS report_date, scale_no, mode_code, count(*) AS total_day
    FROM weighings WHERE scale_no IN (22, 26, 27, 48, 49) GROUP BY ALL
)
SELECT *,
    (100000 * total_day // sum(total_day) OVER scale_day::BIGINT * 0.001)::DECIMAL(10, 2)
        AS percentage
FROM counts WINDOW scale_day AS (PARTITION BY report_date, scale_no)
