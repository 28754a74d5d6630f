WITH latest AS (
    SELECT * FROM weighing_changes
    QUALIFY row_number() OVER (PARTITION BY weighing_id ORDER BY change_id DESC) = 1
), both_states AS (
    SELECT 'old' AS state, * FROM weighings
    UNION ALL BY NAME
    SELECT 'new' AS state, * FROM weighings ANTI JOIN latest USING (weighing_id)
    UNION ALL BY NAME
    SELECT 'new' AS state, latest.* FROM latest LEFT JOIN weighings USING (weighing_id)
    WHERE NOT is_deleted
), seen AS (
    SELECT state, dt_created::DATE AS report_date, count(DISTINCT element_id) AS all_rec
    FROM both_states WHERE scale_no IN (48, 49) GROUP BY ALL
), per_element AS (
    SELECT state, a.dt_created::DATE AS report_date,
        count(*) AS pairs,
        count(a.netto_weight - b.netto_weight) AS weighed_pairs,
        sum(a.netto_weight - b.netto_weight) AS difference
    FROM both_states a JOIN both_states b USING (state, element_id)
    WHERE a.scale_no = 48 AND b.scale_no = 49
    GROUP BY state, report_date, element_id
    HAVING abs(
        max(a.netto_weight) FILTER (a.mode_code = 3) - max(b.netto_weight) FILTER (b.mode_code = 3)
    ) <= 5
), figures AS (
    SELECT state, report_date, sum(pairs)::DECIMAL(30, 0) AS ok, all_rec,
        (100000 * ok::BIGINT // all_rec * 0.001)::DECIMAL(18, 2) AS percent_good,
        ((1000 * sum(difference))::BIGINT // sum(weighed_pairs)::BIGINT * 0.001)::DECIMAL(10, 2)
            AS diff
    FROM per_element JOIN seen USING (state, report_date) GROUP BY state, report_date, all_rec
)
SELECT report_date, o.ok AS old_ok, n.ok AS new_ok,
    o.all_rec AS old_all_rec, n.all_rec AS new_all_rec,
    o.percent_good AS old_percent_good, n.percent_good AS new_percent_good,
    o.diff AS old_diff, n.diff AS new_diff
FROM (FROM figures WHERE state = 'old') o FULL JOIN (FROM figures WHERE state = 'new') n
    USING (report_date)
WHERE (o.ok, o.all_rec, o.diff) IS DISTINCT FROM (n.ok, n.all_rec, n.diff)
