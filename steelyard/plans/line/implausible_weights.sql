WITH weights AS (
    SELECT dt_created::DATE AS report_date, element_id, scale_no, max(netto_weight) AS weight
    FROM weighings
    WHERE mode_code = 3 AND element_id <> 0 AND netto_weight IS NOT NULL
        AND scale_no IN (22, 26, 27, 48, 49)
    GROUP BY ALL
), items AS (
    SELECT report_date, element_id, list_sort(list(weight))[(count(*) + 1) // 2] AS usual_weight
    FROM weights GROUP BY report_date, element_id HAVING count(*) >= 3
)
SELECT *,
    CASE
        WHEN weight <= 0 THEN 'not_positive'
        WHEN weight < 0.75 * usual_weight THEN 'too_light'
        WHEN weight > 1.25 * usual_weight THEN 'too_heavy'
    END AS finding
FROM weights JOIN items USING (report_date, element_id)
WHERE usual_weight > 0 AND finding IS NOT NULL
