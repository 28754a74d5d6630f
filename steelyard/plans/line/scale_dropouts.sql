WITH moments AS (
    SELECT scale_no, dt_created AS moment FROM weighings WHERE scale_no IN (22, 26, 27, 48, 49)
    UNION
    SELECT scale_no, unnest([TIMESTAMP '0001-01-01', TIMESTAMP '9999-01-01'])
    FROM unnest([22, 26, 27, 48, 49]) AS route (scale_no)
), gaps AS (
    SELECT scale_no, moment AS since,
        lead(moment) OVER (PARTITION BY scale_no ORDER BY moment) AS till
    FROM moments
), levels AS (
    SELECT moment, sum(sum(step)) OVER (ORDER BY moment) >= 3 AS running
    FROM (
        SELECT unnest([since, till]) AS moment, unnest([1, -1]) AS step
        FROM gaps WHERE till <= since + INTERVAL 10 MINUTE
    )
    GROUP BY moment
), runs AS (
    SELECT moment AS since, lead(moment) OVER (ORDER BY moment) AS till
    FROM (FROM levels QUALIFY running IS DISTINCT FROM lag(running) OVER (ORDER BY moment))
    QUALIFY running
)
SELECT scale_no, greatest(silence.since, runs.since) AS started_at,
    least(silence.till, runs.till) AS ended_at,
    (epoch_us(ended_at) - epoch_us(started_at)) // 1000 AS silent_ms
FROM (FROM gaps WHERE till >= since + INTERVAL 30 MINUTE) silence
    JOIN runs ON silence.since < runs.till AND runs.since < silence.till
WHERE silent_ms >= 30 * 60 * 1000
