WITH items AS (
    SELECT dt_created::DATE AS report_date,
        max(netto_weight) FILTER (mode_code = 3 AND scale_no = 48)
            - max(netto_weight) FILTER (mode_code = 3 AND scale_no = 49) AS difference,
        if(abs(difference) <= 5, difference, NULL) AS matching
    FROM weighings WHERE scale_no IN (48, 49) AND element_id IS NOT NULL
    GROUP BY report_date, element_id
)
SELECT report_date, count(*) AS all_rec, count(matching) AS matched,
    (100000 * count(matching) // count(*) * 0.001)::DECIMAL(10, 2) AS percent_good,
    ((1000 * sum(matching))::BIGINT // nullif(count(matching), 0) * 0.001)::DECIMAL(10, 2) AS diff
FROM items GROUP BY report_date
