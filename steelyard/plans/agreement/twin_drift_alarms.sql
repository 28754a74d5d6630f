WITH RECURSIVE items AS (
    SELECT date_trunc('hour', dt_created) AS hour_start,
        max(netto_weight) FILTER (scale_no = 48) - max(netto_weight) FILTER (scale_no = 49) AS diff
    FROM weighings WHERE mode_code = 3 AND element_id IS NOT NULL GROUP BY hour_start, element_id
), hourly AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY hour_start) AS step, hour_start, count(*) AS item_count,
        list(diff ORDER BY diff)[(count(*) + 1) // 2] AS median_diff
    FROM items WHERE diff IS NOT NULL GROUP BY hour_start
), chart AS (
    SELECT 0::BIGINT AS step, 0::DECIMAL(12, 2) AS high_sum, 0::DECIMAL(12, 2) AS low_sum
    UNION ALL
    SELECT hourly.step,
        greatest(if(greatest(high_sum, low_sum) > 5, 0, high_sum) + median_diff - 0.5, 0),
        greatest(if(greatest(high_sum, low_sum) > 5, 0, low_sum) - median_diff - 0.5, 0)
    FROM chart JOIN hourly ON hourly.step = chart.step + 1
)
SELECT * EXCLUDE (step), greatest(high_sum, low_sum) > 5 AS alarm
FROM hourly JOIN chart USING (step)
