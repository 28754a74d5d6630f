WITH candidates AS (
    SELECT DISTINCT weighing_id, scale_no, tarra, dt_created
    FROM weighings WHERE mode_code = 3 AND scale_no IN (22, 26, 27, 48, 49)
), polls AS (
    SELECT DISTINCT unnest(range(day, day + INTERVAL 25 HOUR, INTERVAL 15 MINUTE)) AS poll_time
    FROM (SELECT DISTINCT dt_created::DATE AS day FROM candidates)
), turns AS (
    SELECT *, rank() OVER (PARTITION BY poll_time, scale_no ORDER BY weighing_id) AS turn
    FROM polls JOIN candidates ON dt_created BETWEEN poll_time - INTERVAL 30 MINUTE AND poll_time
), polled AS (
    SELECT poll_time,
        row_number() OVER (PARTITION BY poll_time ORDER BY turn, scale_no)::INT AS sample_position,
        weighing_id, scale_no, tarra, dt_created
    FROM turns QUALIFY sample_position <= 5
)
SELECT *, row_number() OVER (PARTITION BY weighing_id ORDER BY poll_time) = 1 AS appended
FROM polled
