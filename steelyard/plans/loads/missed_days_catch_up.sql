WITH calendar AS (
    SELECT unnest(generate_series(min(dt_created)::DATE, DATE '2021-04-14', INTERVAL 1 DAY))::DATE
        AS report_date
    FROM (SELECT dt_created FROM weighings UNION ALL SELECT dt_created FROM carcasses)
), weighed AS (
    SELECT dt_created::DATE AS report_date,
        count(DISTINCT (scale_no, mode_code)) AS groups, count(*) AS weighed
    FROM weighings WHERE scale_no IN (22, 26, 27, 48, 49) GROUP BY ALL
), exported AS (
    SELECT dt_created::DATE AS report_date, count(*) AS exported, count(matrix_karkas) AS coded
    FROM carcasses WHERE element_id IS NOT NULL GROUP BY ALL
)
SELECT report_date,
    CASE WHEN report_date < DATE '2021-04-02' THEN TIMESTAMP '2021-04-02 12:00:00'
        ELSE TIMESTAMP '2021-04-15 12:00:00' END AS loaded_at,
    coalesce(groups, 0) AS mode_share_rows,
    coalesce(weighed, 0) AS total_weighings,
    coalesce(exported, 0) AS total_hist,
    coalesce(exported - coded, 0) AS missing_hist
FROM calendar LEFT JOIN weighed USING (report_date) LEFT JOIN exported USING (report_date)
