SELECT *, count(*) OVER same_id AS copies,
    count(DISTINCT (scale_no, tarra, dt_created)) OVER same_id AS versions
FROM tare_board
WINDOW same_id AS (PARTITION BY weighing_id)
QUALIFY row_number() OVER (
    PARTITION BY weighing_id ORDER BY dt_created DESC, tarra DESC NULLS LAST, scale_no
) = 1
