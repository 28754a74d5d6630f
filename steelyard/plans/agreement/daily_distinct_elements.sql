SELECT dt_created::DATE AS report_date,
    count(DISTINCT element_id) AS all_rec,
    count(DISTINCT element_id) FILTER (scale_no = 48)
        + count(DISTINCT element_id) FILTER (scale_no = 49) - all_rec AS on_both
FROM weighings WHERE scale_no IN (48, 49) GROUP BY report_date
