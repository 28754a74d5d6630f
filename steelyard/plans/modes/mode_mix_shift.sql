WITH reported AS (
    SELECT scale_no, mode_code, dt_created::DATE AS day
    FROM weighings WHERE scale_no IN (22, 26, 27, 48, 49)
), per_mode AS (
    SELECT scale_no, report_date, mode_code,
        count(*) FILTER (day = report_date) AS on_day,
        count(*) FILTER (day < report_date) AS in_baseline
    FROM (SELECT DISTINCT scale_no, day AS report_date FROM reported) JOIN reported USING (scale_no)
    WHERE day BETWEEN report_date - 7 AND report_date GROUP BY ALL
), with_totals AS (
    SELECT *, sum(on_day) OVER scale_day::BIGINT AS day_rows,
        sum(in_baseline) OVER scale_day::BIGINT AS baseline_rows
    FROM per_mode WINDOW scale_day AS (PARTITION BY scale_no, report_date)
)
SELECT scale_no, report_date, day_rows, baseline_rows,
    sum(abs(100 * on_day / day_rows - 100 * in_baseline / nullif(baseline_rows, 0))) / 2
        AS shift_points
FROM with_totals GROUP BY scale_no, report_date, day_rows, baseline_rows
