WITH gaps AS (
    SELECT *, dt_created > lag(dt_created) OVER in_order + INTERVAL 10 MINUTE AS follows_gap
    FROM weighings WINDOW in_order AS (PARTITION BY scale_no ORDER BY dt_created)
), numbered AS (
    SELECT *, count(*) FILTER (follows_gap) OVER in_order AS stretch
    FROM gaps WINDOW in_order AS (PARTITION BY scale_no ORDER BY dt_created)
), stretches AS (
    SELECT scale_no, min(dt_created) AS started_at, max(dt_created) AS ended_at,
        count(*) AS weighing_count, count(*) FILTER (mode_code = 3) AS mode_3_count
    FROM numbered GROUP BY scale_no, stretch
)
SELECT *, (epoch_us(started_at) - epoch_us(lag(ended_at) OVER in_order)) // 1000 AS idle_before_ms
FROM stretches WINDOW in_order AS (PARTITION BY scale_no ORDER BY started_at)
