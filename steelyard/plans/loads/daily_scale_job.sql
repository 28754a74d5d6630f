WITH yesterday AS (
    SELECT * FROM weighings WHERE dt_created::DATE = DATE '2021-04-14'
), matching AS (
    SELECT element_id
    FROM yesterday a JOIN weighings b USING (element_id)
    WHERE a.scale_no = 48 AND b.scale_no = 49 AND a.mode_code = 3 AND b.mode_code = 3
    GROUP BY element_id
    HAVING abs(max(a.netto_weight) - max(b.netto_weight)) <= 5
), pairs AS (
    SELECT a.netto_weight - b.netto_weight AS difference,
        (SELECT count(DISTINCT element_id) FROM yesterday WHERE scale_no IN (48, 49)) AS all_rec
    FROM matching JOIN yesterday a USING (element_id) JOIN weighings b USING (element_id)
    WHERE a.scale_no = 48 AND b.scale_no = 49
), counts AS (
    SELECT scale_no, mode_code, count(*) AS total_day,
        sum(count(*)) OVER (PARTITION BY scale_no)::BIGINT AS scale_rows
    FROM yesterday WHERE scale_no IN (22, 26, 27, 48, 49)
    GROUP BY scale_no, mode_code
)
SELECT 'mode_share' AS target_name, DATE '2021-04-14' AS report_date, scale_no, mode_code,
    total_day, NULL::BIGINT AS ok, NULL::BIGINT AS all_rec,
    (100000 * total_day // scale_rows * 0.001)::DECIMAL(18, 2) AS percentage,
    NULL::DECIMAL(10, 2) AS diff
FROM counts
UNION ALL
SELECT 'agreement', DATE '2021-04-14', NULL, NULL, NULL, count(*), all_rec,
    (100000 * count(*) // all_rec * 0.001)::DECIMAL(18, 2),
    ((1000 * sum(difference))::BIGINT // count(difference) * 0.001)::DECIMAL(10, 2)
FROM pairs GROUP BY all_rec
