WITH passages AS (
    SELECT * FROM weighings WHERE mode_code = 3 AND netto_weight IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY element_id, scale_no ORDER BY dt_created, weighing_id
    ) = 1
), legs AS (
    SELECT a.dt_created::DATE AS report_date, a.scale_no AS from_scale, b.scale_no AS to_scale,
        count(*) AS element_count,
        list_sort(list((epoch_us(b.dt_created) - epoch_us(a.dt_created)) // 1000)) AS times,
        sum(a.netto_weight)::DECIMAL(20, 2) AS weight_in,
        sum(b.netto_weight)::DECIMAL(20, 2) AS weight_out
    FROM passages a JOIN passages b USING (element_id)
    WHERE [a.scale_no, b.scale_no] IN ([22, 26], [26, 27], [27, 48], [48, 49])
        AND b.dt_created >= a.dt_created
    GROUP BY report_date, from_scale, to_scale
)
SELECT report_date, from_scale, to_scale, element_count,
    times[ceil(0.5 * element_count)::BIGINT] AS median_ms,
    times[ceil(0.95 * element_count)::BIGINT] AS p95_ms,
    weight_in, weight_out,
    (
        (10000000 * (weight_in - weight_out))::BIGINT // nullif(100 * weight_in, 0)::BIGINT * 0.001
    )::DECIMAL(18, 2) AS percent_loss
FROM legs
