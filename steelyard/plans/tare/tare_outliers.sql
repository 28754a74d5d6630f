WITH readings AS (
    SELECT DISTINCT weighing_id, scale_no, dt_created::DATE AS report_date, tarra
    FROM weighings WHERE mode_code = 3 AND isfinite(tarra) AND scale_no IN (22, 26, 27, 48, 49)
), centred AS (
    SELECT *, median(tarra) OVER (PARTITION BY scale_no, report_date) AS median_tarra FROM readings
), spread AS (
    SELECT *, median(abs(tarra - median_tarra)) OVER (PARTITION BY scale_no, report_date) AS mad
    FROM centred
)
SELECT *, 0.6745 * (tarra - median_tarra) / nullif(mad, 0) AS score
FROM spread WHERE abs(score) > 3.5
