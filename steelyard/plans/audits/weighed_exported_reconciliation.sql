WITH weighed AS (
    SELECT element_id, count(*) AS times_weighed, min(dt_created) AS first_weighed
    FROM weighings WHERE scale_no IN (48, 49) AND element_id IS NOT NULL GROUP BY element_id
), exported AS (
    SELECT element_id, count(*) AS times_exported, count(matrix_karkas) AS times_coded,
        min(dt_created) AS first_exported
    FROM carcasses WHERE element_id IS NOT NULL GROUP BY element_id
)
SELECT element_id,
    CASE
        WHEN times_exported IS NULL THEN 'not_exported'
        WHEN times_weighed IS NULL THEN 'not_weighed'
        WHEN times_coded = 0 THEN 'never_coded'
    END AS finding,
    coalesce(times_weighed, 0) AS weighing_rows, coalesce(times_exported, 0) AS export_rows,
    least(first_weighed, first_exported) AS first_seen
FROM weighed FULL JOIN exported USING (element_id) WHERE finding IS NOT NULL
