WITH placed AS (
    SELECT matrix_karkas,
        time_bucket(INTERVAL 10 MINUTE, dt_created) - to_minutes(unnest([0, 10, 20]))
            AS period_start
    FROM carcasses WHERE element_id IS NOT NULL
)
SELECT period_start, count(*) AS total_count, count(*) - count(matrix_karkas) AS missing_count,
    (100 * missing_count // total_count)::INT AS percent_missing
FROM placed GROUP BY period_start
