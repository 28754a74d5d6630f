WITH seen AS (
    SELECT dt_created::DATE AS report_date, count(DISTINCT element_id) AS all_rec
    FROM weighings WHERE scale_no IN (48, 49) GROUP BY report_date
), per_element AS (
    SELECT a.dt_created::DATE AS report_date,
        count(*) AS pairs,
        count(a.netto_weight - b.netto_weight) AS weighed_pairs,
        sum(a.netto_weight - b.netto_weight) AS difference
    FROM weighings a JOIN weighings b USING (element_id)
    WHERE a.scale_no = 48 AND b.scale_no = 49
    GROUP BY report_date, element_id
    HAVING abs(
        max(a.netto_weight) FILTER (a.mode_code = 3) - max(b.netto_weight) FILTER (b.mode_code = 3)
    ) <= 5
)
SELECT report_date, sum(pairs)::BIGINT AS ok, all_rec,
    (100000 * ok // all_rec * 0.001)::DECIMAL(18, 2) AS percent_good,
    ((1000 * sum(difference))::BIGINT // sum(weighed_pairs)::BIGINT * 0.001)::DECIMAL(10, 2) AS diff
FROM per_element JOIN seen USING (report_date) GROUP BY report_date, all_rec
