WITH gaps AS (
    SELECT *, dt_created > lag(dt_created) OVER in_order + INTERVAL 60 SECOND AS follows_gap
    FROM (SELECT DISTINCT * FROM weighings WHERE element_id IS NOT NULL)
    WINDOW in_order AS (PARTITION BY element_id, scale_no ORDER BY dt_created, weighing_id)
), numbered AS (
    SELECT *, count(*) FILTER (follows_gap) OVER in_order AS visit,
        mode_code IS NOT DISTINCT FROM 3 AS regular
    FROM gaps
    WINDOW in_order AS (PARTITION BY element_id, scale_no ORDER BY dt_created, weighing_id)
), per_visit AS (
    SELECT min(dt_created)::DATE AS report_date, scale_no, count(*) AS tries,
        first(regular ORDER BY dt_created, weighing_id) AS opened_regular,
        bool_or(regular) AS any_regular
    FROM numbered GROUP BY element_id, scale_no, visit
)
SELECT report_date, scale_no, count(*) AS visits,
    count(*) FILTER (tries > 1) AS reweighed,
    count(*) FILTER (any_regular AND NOT opened_regular) AS rescued,
    count(*) FILTER (NOT any_regular) AS failed,
    (100000 * reweighed // visits * 0.001)::DECIMAL(10, 2) AS percent_reweighed
FROM per_visit GROUP BY report_date, scale_no
