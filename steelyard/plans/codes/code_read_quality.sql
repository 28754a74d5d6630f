WITH counts AS (
    SELECT dt_created::DATE AS report_date,
        CASE
            WHEN matrix_karkas IS NULL THEN 'missing'
            WHEN regexp_full_match(matrix_karkas, ' *') THEN 'blank'
            WHEN NOT regexp_full_match(matrix_karkas, '[ -~]*') THEN 'garbled'
            WHEN regexp_matches(matrix_karkas, '^ | $|[a-z]') THEN 'untidy'
            ELSE 'plain'
        END AS code_class,
        count(*) AS record_count, max(length(matrix_karkas))::INT AS longest_code
    FROM carcasses WHERE element_id IS NOT NULL GROUP BY report_date, code_class
)
SELECT report_date, code_class, record_count,
    (100000 * record_count // sum(record_count) OVER same_date::BIGINT * 0.001)::DECIMAL(10, 2)
        AS percentage,
    longest_code
FROM counts WINDOW same_date AS (PARTITION BY report_date)
