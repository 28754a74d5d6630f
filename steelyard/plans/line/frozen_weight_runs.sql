WITH numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY scale_no ORDER BY dt_created, weighing_id)
        - row_number() OVER (PARTITION BY scale_no, netto_weight ORDER BY dt_created, weighing_id)
            AS run
    FROM (SELECT DISTINCT * FROM weighings WHERE mode_code = 3 AND netto_weight IS NOT NULL)
)
SELECT scale_no, first(weighing_id ORDER BY dt_created, weighing_id) AS first_weighing_id,
    min(dt_created) AS started_at, max(dt_created) AS ended_at, netto_weight,
    count(*) AS weighing_count, count(DISTINCT element_id) AS element_count
FROM numbered GROUP BY scale_no, netto_weight, run HAVING element_count >= 4
