WITH latest AS (
    SELECT DISTINCT ON (scale_no)
        scale_no, weighing_id AS last_weighing_id, dt_created AS last_seen, mode_code AS last_mode
    FROM weighings ORDER BY scale_no, dt_created DESC, weighing_id DESC
), latest_tare AS (
    SELECT DISTINCT ON (scale_no) scale_no, tarra AS last_tarra, dt_created AS tarra_seen
    FROM weighings WHERE mode_code = 3 AND tarra IS NOT NULL
    ORDER BY scale_no, dt_created DESC, weighing_id DESC
)
SELECT * FROM latest LEFT JOIN latest_tare USING (scale_no)
