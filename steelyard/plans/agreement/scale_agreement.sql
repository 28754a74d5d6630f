WITH yesterday AS (
    SELECT * FROM weighings WHERE dt_created::DATE = DATE '2021-04-14' AND scale_no IN (48, 49)
), per_element AS (
    SELECT count(*) AS pairs,
        count(a.netto_weight - b.netto_weight) AS weighed_pairs,
        sum(a.netto_weight - b.netto_weight) AS difference
    FROM yesterday a JOIN weighings b USING (element_id)
    WHERE a.scale_no = 48 AND b.scale_no = 49
    GROUP BY element_id
    HAVING abs(
        max(a.netto_weight) FILTER (a.mode_code = 3) - max(b.netto_weight) FILTER (b.mode_code = 3)
    ) <= 5
), totals AS (
    SELECT sum(pairs)::BIGINT AS ok,
        (SELECT count(DISTINCT element_id) FROM yesterday) AS all_rec,
        (1000 * sum(difference))::BIGINT // sum(weighed_pairs)::BIGINT AS thousandths
    FROM per_element
)
SELECT DATE '2021-04-14' AS report_date, ok, all_rec,
    (100000 * ok // all_rec * 0.001)::DECIMAL(18, 2) AS percent_good,
    (thousandths * 0.001)::DECIMAL(10, 2) AS diff
FROM totals WHERE ok > 0
