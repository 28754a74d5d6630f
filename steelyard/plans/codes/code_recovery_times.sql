WITH gaps AS (
    SELECT element_id, min(dt_created) AS missing_at
    FROM carcasses WHERE element_id IS NOT NULL AND matrix_karkas IS NULL GROUP BY element_id
)
SELECT gaps.*, dt_created AS recovered_at, matrix_karkas AS recovered_code,
    (epoch_us(dt_created) - epoch_us(missing_at)) // 1000 AS delay_ms
FROM gaps LEFT JOIN carcasses
    ON gaps.element_id = carcasses.element_id
    AND dt_created > missing_at AND matrix_karkas IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY gaps.element_id ORDER BY dt_created, matrix_karkas) = 1
