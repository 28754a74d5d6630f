WITH records AS (
    SELECT * FROM carcasses WHERE element_id IS NOT NULL
), instants AS (
    SELECT dt_created, count(matrix_karkas) = 0 AS blind FROM records GROUP BY dt_created
), numbered AS (
    SELECT *, count(*) FILTER (NOT blind) OVER in_order AS outage,
        lead(dt_created) OVER in_order AS next_instant
    FROM instants WINDOW in_order AS (ORDER BY dt_created)
)
SELECT min(dt_created) AS started_at, max(dt_created) AS ended_at,
    count(*) AS record_count, count(DISTINCT element_id) AS element_count,
    last(next_instant ORDER BY dt_created) AS recovered_at
FROM numbered JOIN records USING (dt_created)
WHERE blind GROUP BY outage HAVING record_count >= 5
