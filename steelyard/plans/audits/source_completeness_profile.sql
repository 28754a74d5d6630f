WITH cells AS (
    SELECT 'weighings' AS source_name, dt_created::DATE AS report_date,
        unnest(['weighing_id', 'element_id', 'scale_no', 'mode_code', 'netto_weight', 'tarra'])
            AS column_name,
        unnest([
            weighing_id::VARCHAR, element_id::VARCHAR, scale_no::VARCHAR, mode_code::VARCHAR,
            netto_weight::VARCHAR, if(tarra = 0, '0', tarra::VARCHAR)
        ]) AS cell
    FROM weighings
    UNION ALL
    SELECT 'carcasses', dt_created::DATE,
        unnest(['element_id', 'matrix_karkas']), unnest([element_id::VARCHAR, matrix_karkas])
    FROM carcasses
)
SELECT source_name, report_date, column_name, count(*) AS row_count,
    count(*) - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count,
    (100000 * null_count // row_count * 0.001)::DECIMAL(10, 2) AS percent_null
FROM cells GROUP BY source_name, report_date, column_name
