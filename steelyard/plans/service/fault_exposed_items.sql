WITH readings AS (
    SELECT weighing_id, element_id, w.scale_no, netto_weight, min(event_id) AS event_id
    FROM weighings w LEFT JOIN (FROM service_events WHERE fault_kind IS NOT NULL) fault
        ON w.scale_no = fault.scale_no
        AND dt_created BETWEEN started_at AND greatest(started_at, ended_at)
    WHERE mode_code = 3 AND element_id IS NOT NULL AND netto_weight IS NOT NULL
    GROUP BY ALL
)
SELECT element_id, scale_no, count(event_id) AS exposed_count, min(event_id) AS first_event_id,
    max(netto_weight) AS reported_weight,
    max(netto_weight) FILTER (event_id IS NULL) AS sound_weight
FROM readings GROUP BY element_id, scale_no HAVING exposed_count > 0
