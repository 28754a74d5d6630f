WITH runs AS (
    SELECT unnest([TIMESTAMP '2021-04-12 12:00:00', TIMESTAMP '2021-04-15 12:00:00']) AS run_time
), reported AS (
    SELECT *, dt_created::DATE AS day FROM weighings WHERE scale_no IN (22, 26, 27, 48, 49)
), matches AS (
    SELECT a.day
    FROM reported a JOIN reported b USING (element_id)
    WHERE a.scale_no = 48 AND b.scale_no = 49 AND a.mode_code = 3 AND b.mode_code = 3
    GROUP BY a.day, element_id
    HAVING abs(max(a.netto_weight) - max(b.netto_weight)) <= 5
), produced AS (
    SELECT run_time,
        (SELECT least(count(*), 1) FROM matches WHERE day = run_time::DATE - 1) AS agreement,
        (
            SELECT count(DISTINCT (scale_no, mode_code)) FROM reported
            WHERE day = run_time::DATE - 1
        ) AS mode_share,
        (
            SELECT least(count(DISTINCT weighing_id), 5) FROM reported
            WHERE mode_code = 3 AND dt_created BETWEEN run_time - INTERVAL 30 MINUTE AND run_time
        ) AS tare_sample,
        (SELECT least(count(*), 1) FROM live_export WHERE matrix_karkas = 0) AS code_report
    FROM runs
)
SELECT run_time, target_name, rows_produced, if(rows_produced = 0, 'empty', 'loaded') AS run_status
FROM produced
UNPIVOT (rows_produced FOR target_name IN (agreement, mode_share, tare_sample, code_report))
