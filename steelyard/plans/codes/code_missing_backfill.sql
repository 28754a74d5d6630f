WITH calendar AS (
    SELECT unnest(generate_series(min(dt_created)::DATE, max(dt_created), INTERVAL 1 DAY))::DATE
        AS report_date
    FROM carcasses
)
SELECT report_date, count(element_id) AS total_hist,
    count(element_id) FILTER (matrix_karkas IS NULL) AS missing_hist,
    (100 * missing_hist // nullif(total_hist, 0))::INT AS percent_missing
FROM calendar LEFT JOIN carcasses ON dt_created::DATE = report_date GROUP BY report_date
