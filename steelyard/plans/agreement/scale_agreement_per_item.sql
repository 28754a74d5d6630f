WITH seen AS (
    SELECT dt_created::DATE AS report_date, element_id,
        max(netto_weight) FILTER (scale_no = 48 AND mode_code = 3) AS weight_48
    FROM weighings WHERE scale_no IN (48, 49) AND element_id IS NOT NULL GROUP BY ALL
), partners AS (
    SELECT element_id, max(netto_weight) AS weight_49
    FROM weighings WHERE scale_no = 49 AND mode_code = 3 GROUP BY element_id
), items AS (
    SELECT report_date, weight_48 - weight_49 AS difference,
        if(abs(difference) <= 5, difference, NULL) AS matching
    FROM seen LEFT JOIN partners USING (element_id)
)
SELECT report_date, count(*) AS all_rec, count(difference) AS compared,
    count(matching) AS matched,
    (100000 * count(matching) // count(*) * 0.001)::DECIMAL(10, 2) AS percent_good,
    ((1000 * sum(matching))::BIGINT // nullif(count(matching), 0) * 0.001)::DECIMAL(10, 2) AS diff
FROM items GROUP BY report_date
