WITH arrivals AS (
    SELECT *, max(dt_created) OVER (ORDER BY weighing_id) AS frontier
    FROM (SELECT DISTINCT * FROM weighings)
)
SELECT dt_created::DATE AS report_date, scale_no, count(*) AS weighing_count,
    count(*) FILTER (frontier > dt_created + INTERVAL 30 MINUTE) AS missed_poll,
    count(*) FILTER (frontier::DATE > dt_created::DATE) AS missed_day,
    max(epoch_us(frontier) - epoch_us(dt_created)) // 1000 AS max_late_ms
FROM arrivals GROUP BY report_date, scale_no
