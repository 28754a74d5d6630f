SELECT DISTINCT weighing_id, element_id, dt_created
FROM weighings a
WHERE scale_no = 48 AND element_id IS NOT NULL AND NOT EXISTS (
    SELECT * FROM weighings b
    WHERE b.scale_no = 49 AND b.element_id = a.element_id
        AND b.dt_created BETWEEN a.dt_created AND a.dt_created + INTERVAL 60 SECOND
)
