WITH seen AS (
    SELECT dt_created::DATE AS report_date, element_id, bool_or(scale_no = 48) AS on_48,
        max(netto_weight) FILTER (scale_no = 48 AND mode_code = 3) AS weight_48
    FROM weighings WHERE scale_no IN (48, 49) AND element_id IS NOT NULL GROUP BY ALL
), partners AS (
    SELECT element_id, max(netto_weight) FILTER (mode_code = 3) AS weight_49
    FROM weighings WHERE scale_no = 49 GROUP BY element_id
)
SELECT report_date, element_id, weight_48, weight_49,
    CASE
        WHEN NOT on_48 THEN 'not_on_48'
        WHEN partners.element_id IS NULL THEN 'not_on_49'
        WHEN weight_48 IS NULL THEN 'no_weight_48'
        WHEN weight_49 IS NULL THEN 'no_weight_49'
        WHEN weight_48 - weight_49 > 5 THEN 'heavier_on_48'
        WHEN weight_48 - weight_49 < -5 THEN 'lighter_on_48'
    END AS reason
FROM seen LEFT JOIN partners USING (element_id) WHERE reason IS NOT NULL
