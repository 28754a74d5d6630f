WITH judged AS (
    SELECT *,
        CASE
            WHEN row_number() OVER (PARTITION BY weighing_id) > 1 THEN 'repeated'
            WHEN element_id IS NULL OR mode_code IS NULL OR netto_weight IS NULL THEN 'quarantined'
            ELSE 'stored'
        END AS fate
    FROM weighings
)
SELECT dt_created::DATE AS report_date,
    count(*) AS rows_read,
    count(*) FILTER (fate = 'repeated') AS rows_repeated,
    count(*) FILTER (fate = 'quarantined') AS rows_quarantined,
    count(*) FILTER (fate = 'stored') AS rows_stored,
    sum(netto_weight) FILTER (fate = 'stored')::DECIMAL(20, 2) AS net_total,
    max(weighing_id) FILTER (fate = 'stored') AS last_weighing_id
FROM judged GROUP BY report_date
