WITH regular AS (
    SELECT DISTINCT * FROM weighings
    WHERE mode_code = 3 AND element_id IS NOT NULL AND netto_weight IS NOT NULL
)
SELECT a.weighing_id, a.element_id, b.weighing_id AS partner_id,
    (epoch_us(b.dt_created) - epoch_us(a.dt_created)) // 1000 AS gap_ms,
    a.netto_weight - b.netto_weight AS diff,
    abs(diff) <= 5 AS agrees
FROM (FROM regular WHERE scale_no = 48) a
LEFT JOIN (FROM regular WHERE scale_no = 49) b
    ON a.element_id = b.element_id
    AND b.dt_created BETWEEN a.dt_created - INTERVAL 60 SECOND AND a.dt_created + INTERVAL 60 SECOND
QUALIFY row_number() OVER (
    PARTITION BY a.weighing_id
    ORDER BY abs(epoch_us(b.dt_created) - epoch_us(a.dt_created)), b.weighing_id
) = 1
