WITH candidates AS (
    SELECT DISTINCT *, time_bucket(INTERVAL 30 MINUTE, dt_created) AS slot_start
    FROM weighings WHERE mode_code = 3 AND scale_no IN (22, 26, 27, 48, 49)
), turns AS (
    SELECT *, rank() OVER (PARTITION BY slot_start, scale_no ORDER BY weighing_id) AS turn
    FROM candidates
)
SELECT slot_start,
    row_number() OVER (PARTITION BY slot_start ORDER BY turn, scale_no)::INT AS sample_position,
    weighing_id, scale_no, tarra, dt_created
FROM turns QUALIFY sample_position <= 5
