WITH items AS (
    SELECT max(netto_weight) FILTER (scale_no = 48) AS x,
        max(netto_weight) FILTER (scale_no = 49) AS y
    FROM weighings WHERE mode_code = 3 AND element_id IS NOT NULL
    GROUP BY element_id, dt_created::DATE
), bands AS (
    SELECT (floor((x + y) / 20) * 10)::INT AS band_start, count(*) AS item_count,
        count(*) FILTER (abs(x - y) <= 5) AS matched,
        ((1000 * sum(x - y))::BIGINT // count(*) * 0.001)::DECIMAL(11, 2) AS mean_diff,
        list(x - y ORDER BY x - y) AS differences
    FROM items WHERE x - y IS NOT NULL GROUP BY band_start
)
SELECT * EXCLUDE (differences),
    differences[ceil(0.025 * item_count)::BIGINT] AS lower_limit,
    differences[ceil(0.5 * item_count)::BIGINT] AS median_diff,
    differences[ceil(0.975 * item_count)::BIGINT] AS upper_limit
FROM bands
