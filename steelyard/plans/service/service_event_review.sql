WITH events AS (
    SELECT DISTINCT * REPLACE (greatest(started_at, ended_at) AS ended_at) FROM service_events
), held AS (
    SELECT DISTINCT event_id, weighing_id, mode_code, tarra,
        CASE WHEN dt_created < started_at THEN 'before'
            WHEN dt_created > ended_at THEN 'after' ELSE 'during' END AS phase_name
    FROM events JOIN weighings USING (scale_no)
    WHERE dt_created BETWEEN started_at - INTERVAL 24 HOUR AND ended_at + INTERVAL 24 HOUR
)
SELECT event_id, phase_name, scale_no, fault_kind, count(weighing_id) AS weighing_count,
    (100000 * count(*) FILTER (mode_code = 3) // nullif(weighing_count, 0) * 0.001)::DECIMAL(10, 2)
        AS percent_mode_3,
    quantile_disc(tarra, 0.5) FILTER (mode_code = 3 AND isfinite(tarra)) AS median_tarra
FROM (SELECT *, unnest(['before', 'during', 'after']) AS phase_name FROM events)
    LEFT JOIN held USING (event_id, phase_name)
GROUP BY event_id, phase_name, scale_no, fault_kind
