WITH weights AS (
    SELECT * FROM weighings
    WHERE mode_code = 3 AND scale_no IN (48, 49) AND netto_weight IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY element_id, dt_created ORDER BY weighing_id DESC) = 1
)
SELECT c.element_id, matrix_karkas, c.dt_created AS exported_at,
    weighing_id, scale_no, netto_weight, w.dt_created AS weighed_at
FROM carcasses c ASOF LEFT JOIN weights w
    ON c.element_id = w.element_id AND c.dt_created >= w.dt_created
