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
), counts AS (
    SELECT state, dt_created::DATE AS report_date, scale_no, mode_code, count(*) AS total
    FROM both_states WHERE scale_no IN (22, 26, 27, 48, 49) GROUP BY ALL
), shares AS (
    SELECT *,
        (100000 * total // sum(total) OVER scale_day::BIGINT * 0.001)::DECIMAL(10, 2) AS percentage
    FROM counts WINDOW scale_day AS (PARTITION BY state, report_date, scale_no)
)
SELECT report_date, scale_no, mode_code,
    coalesce(max(total) FILTER (state = 'old'), 0) AS old_total,
    coalesce(max(total) FILTER (state = 'new'), 0) AS new_total,
    max(percentage) FILTER (state = 'old') AS old_percentage,
    max(percentage) FILTER (state = 'new') AS new_percentage
FROM shares GROUP BY report_date, scale_no, mode_code
HAVING old_total <> new_total OR old_percentage IS DISTINCT FROM new_percentage
