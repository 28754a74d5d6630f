WITH steps AS (
    SELECT scale_no, lag(mode_code) OVER in_order AS from_mode, mode_code AS to_mode
    FROM (SELECT DISTINCT * FROM weighings)
    WINDOW in_order AS (PARTITION BY scale_no ORDER BY dt_created, weighing_id)
    QUALIFY row_number() OVER in_order > 1
), counts AS (
    SELECT scale_no, from_mode, to_mode, count(*) AS transition_count FROM steps GROUP BY ALL
)
SELECT *,
    (100000 * transition_count // sum(transition_count) OVER origin::BIGINT * 0.001)::DECIMAL(10, 2)
        AS percentage
FROM counts WINDOW origin AS (PARTITION BY scale_no, from_mode)
