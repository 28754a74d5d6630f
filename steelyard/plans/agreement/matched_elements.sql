SELECT element_id,
    max(a.netto_weight) AS weight_48,
    max(b.netto_weight) AS weight_49,
    (weight_48 - weight_49)::DECIMAL(10, 2) AS diff
FROM weighings a JOIN weighings b USING (element_id, mode_code)
WHERE mode_code = 3 AND a.scale_no = 48 AND b.scale_no = 49
    AND a.dt_created::DATE = DATE '2021-04-14'
GROUP BY element_id HAVING abs(weight_48 - weight_49) <= 5
