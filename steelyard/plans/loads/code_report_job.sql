WITH figures AS (
    SELECT DATE '2021-04-14' AS report_date,
        (SELECT max(aantal) FROM live_export WHERE matrix_karkas = 0) AS missing_live,
        count(*) AS total_hist,
        count(*) - count(matrix_karkas) AS missing_hist,
        (100 * missing_hist // nullif(total_hist, 0))::INT AS percent_missing
    FROM carcasses
    WHERE element_id IS NOT NULL AND dt_created::DATE = DATE '2021-04-14'
)
SELECT *,
    concat_ws(
        ' | ', missing_live, total_hist, missing_hist,
        coalesce(percent_missing::VARCHAR, 'null'), report_date
    ) AS report_line,
    percent_missing IS NOT NULL AS is_complete
FROM figures WHERE missing_live IS NOT NULL
