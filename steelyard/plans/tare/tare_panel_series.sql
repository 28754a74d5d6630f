WITH readings AS (
    SELECT DISTINCT *, time_bucket(INTERVAL 30 MINUTE, dt_created) AS slot_start
    FROM weighings WHERE mode_code = 3 AND isfinite(tarra) AND scale_no IN (22, 26, 27, 48, 49)
), grid AS (
    SELECT scale_no, unnest(range(day, day + INTERVAL 1 DAY, INTERVAL 30 MINUTE)) AS slot_start
    FROM (SELECT DISTINCT scale_no, dt_created::DATE AS day FROM readings)
), slots AS (
    SELECT scale_no, slot_start, count(tarra) AS reading_count,
        min(tarra) AS min_tarra, max(tarra) AS max_tarra, avg(tarra) AS mean_tarra
    FROM grid LEFT JOIN readings USING (scale_no, slot_start) GROUP BY ALL
), instants AS (
    SELECT scale_no, dt_created, arg_max(tarra, weighing_id) AS last_tarra
    FROM readings GROUP BY ALL
)
SELECT slots.*, last_tarra
FROM slots ASOF LEFT JOIN instants
    ON slots.scale_no = instants.scale_no AND slot_start + INTERVAL 30 MINUTE > dt_created
