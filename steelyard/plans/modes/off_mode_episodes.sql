WITH numbered AS (
    SELECT *, count(*) FILTER (mode_code = 3) OVER in_order AS episode,
        lead(dt_created) OVER in_order AS next_time
    FROM (SELECT DISTINCT * FROM weighings WHERE scale_no IN (22, 26, 27, 48, 49))
    WINDOW in_order AS (PARTITION BY scale_no ORDER BY dt_created, weighing_id)
)
SELECT scale_no, first(weighing_id ORDER BY dt_created, weighing_id) AS first_weighing_id,
    min(dt_created) AS started_at, max(dt_created) AS ended_at,
    count(*) AS weighing_count, count(DISTINCT element_id) AS element_count,
    last(next_time ORDER BY dt_created, weighing_id) AS recovered_at
FROM numbered WHERE mode_code IS DISTINCT FROM 3
GROUP BY scale_no, episode HAVING weighing_count >= 3
