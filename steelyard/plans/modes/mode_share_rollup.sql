WITH at_each_level AS (
    SELECT *, unnest(['week_scale', 'week', 'scale', 'all']) AS level_name
    FROM weighings WHERE scale_no IN (22, 26, 27, 48, 49)
), counts AS (
    SELECT level_name,
        if(level_name LIKE 'week%', date_trunc('week', dt_created)::DATE, NULL) AS week_start,
        if(level_name LIKE '%scale', scale_no, NULL) AS scale_no,
        mode_code, count(*) AS weighing_count
    FROM at_each_level GROUP BY ALL
)
SELECT *,
    (100000 * weighing_count // sum(weighing_count) OVER whole::BIGINT * 0.001)::DECIMAL(10, 2)
        AS percentage
FROM counts WINDOW whole AS (PARTITION BY level_name, week_start, scale_no)
