WITH readings AS (
    SELECT DISTINCT * FROM weighings
    WHERE mode_code = 3 AND isfinite(tarra) AND scale_no IN (22, 26, 27, 48, 49)
)
SELECT weighing_id, scale_no, tarra,
    count(*) OVER trail AS trail_count, avg(tarra) OVER trail AS trail_mean,
    min(tarra) OVER trail AS trail_min, max(tarra) OVER trail AS trail_max,
    tarra < trail_min OR tarra > trail_max AS outside_range
FROM readings
WINDOW trail AS (
    PARTITION BY scale_no ORDER BY dt_created
    RANGE BETWEEN INTERVAL 30 MINUTE PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
)
