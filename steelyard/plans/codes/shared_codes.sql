WITH cleaned AS (
    SELECT *,
        translate(
            trim(matrix_karkas, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
        ) AS clean_code
    FROM carcasses WHERE element_id IS NOT NULL
)
SELECT clean_code, count(DISTINCT element_id) AS element_count, count(*) AS record_count,
    min(dt_created) AS first_seen, max(dt_created) AS last_seen,
    first(element_id ORDER BY dt_created, element_id) AS first_element_id
FROM cleaned WHERE clean_code <> '' GROUP BY clean_code HAVING element_count >= 2
