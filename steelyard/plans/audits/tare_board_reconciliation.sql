WITH judged AS (
    SELECT weighing_id,
        CASE
            WHEN w.scale_no IS NULL THEN 1
            WHEN b.scale_no <> w.scale_no THEN 2
            WHEN date_trunc('second', b.dt_created) <> date_trunc('second', w.dt_created) THEN 3
            WHEN b.tarra IS DISTINCT FROM w.tarra THEN 4
        END AS fault
    FROM tare_board b LEFT JOIN (SELECT DISTINCT * FROM weighings) w USING (weighing_id)
)
SELECT weighing_id,
    ['no_source', 'scale_differs', 'time_differs', 'tarra_differs'][min(fault)] AS finding,
    count(*) AS board_rows, count(fault) AS faulty_rows
FROM judged GROUP BY weighing_id HAVING faulty_rows > 0
