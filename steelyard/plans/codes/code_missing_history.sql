SELECT DATE '2021-04-14' AS report_date, count(*) AS total_hist,
    count(*) - count(matrix_karkas) AS missing_hist,
    (100 * missing_hist // nullif(total_hist, 0))::INT AS percent_missing
FROM carcasses WHERE element_id IS NOT NULL AND dt_created::DATE = DATE '2021-04-14'
