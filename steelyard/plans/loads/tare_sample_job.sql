WITH candidates AS (
    SELECT DISTINCT weighing_id, scale_no, tarra, dt_created
    FROM weighings
    WHERE mode_code = 3 AND scale_no IN (22, 26, 27, 48, 49)
        AND dt_created BETWEEN TIMESTAMP '2021-04-15 11:30:00' AND TIMESTAMP '2021-04-15 12:00:00'
), turns AS (
    SELECT *, rank() OVER (PARTITION BY scale_no ORDER BY weighing_id) AS turn FROM candidates
), polled AS (
    SELECT row_number() OVER (ORDER BY turn, scale_no)::INT AS sample_position, * EXCLUDE (turn),
        weighing_id NOT IN (SELECT weighing_id FROM tare_board) AS appended
    FROM turns QUALIFY sample_position <= 5
)
SELECT *, (SELECT count(*) FROM tare_board) + count(*) FILTER (appended) OVER () AS board_rows
FROM polled
