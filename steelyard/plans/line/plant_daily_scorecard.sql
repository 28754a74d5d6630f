WITH dates AS (
    SELECT dt_created::DATE AS report_date FROM weighings
    UNION SELECT dt_created::DATE FROM carcasses
), modes AS (
    SELECT dt_created::DATE AS report_date, count(*) AS weighed,
        count(*) FILTER (mode_code = 3) AS regular,
        avg(tarra) FILTER (mode_code = 3 AND isfinite(tarra)) AS mean_tarra
    FROM weighings WHERE scale_no IN (22, 26, 27, 48, 49) GROUP BY report_date
), seen AS (
    SELECT dt_created::DATE AS report_date, element_id,
        max(netto_weight) FILTER (scale_no = 48 AND mode_code = 3) AS weight_48
    FROM weighings WHERE scale_no IN (48, 49) AND element_id IS NOT NULL GROUP BY ALL
), partners AS (
    SELECT element_id, max(netto_weight) AS weight_49
    FROM weighings WHERE scale_no = 49 AND mode_code = 3 GROUP BY element_id
), twins AS (
    SELECT report_date, count(*) AS items,
        count(*) FILTER (abs(weight_48 - weight_49) <= 5) AS matches
    FROM seen LEFT JOIN partners USING (element_id) GROUP BY report_date
), codes AS (
    SELECT dt_created::DATE AS report_date, count(*) AS exported, count(matrix_karkas) AS coded
    FROM carcasses WHERE element_id IS NOT NULL GROUP BY report_date
)
SELECT report_date,
    coalesce(weighed, 0) AS total_weighings,
    (100000 * regular // weighed * 0.001)::DECIMAL(10, 2) AS percent_mode_3,
    mean_tarra,
    coalesce(items, 0) AS all_rec,
    (100000 * matches // items * 0.001)::DECIMAL(10, 2) AS percent_matched,
    coalesce(exported, 0) AS total_hist,
    (100 * (exported - coded) // exported)::INT AS percent_missing
FROM dates
LEFT JOIN modes USING (report_date)
LEFT JOIN twins USING (report_date)
LEFT JOIN codes USING (report_date)
