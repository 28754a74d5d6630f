WITH entries AS (
    SELECT NULL::BIGINT AS change_id, false AS is_deleted, * FROM weighings
    UNION BY NAME
    SELECT * FROM weighing_changes
), states AS (
    SELECT weighing_id, change_id,
        CASE WHEN NOT is_deleted
            THEN struct_pack(element_id, scale_no, mode_code, netto_weight, tarra, dt_created)
        END AS state,
        lag(state) OVER (PARTITION BY weighing_id ORDER BY change_id NULLS FIRST) AS previous
    FROM entries
)
SELECT weighing_id, row_number() OVER in_order::INT AS version_no,
    CASE WHEN change_id IS NULL THEN 'original' WHEN state IS NULL THEN 'deleted'
        WHEN previous IS NULL THEN 'inserted' ELSE 'updated' END AS version_kind,
    change_id AS from_change_id, lead(change_id) OVER in_order AS to_change_id, state.*
FROM states WHERE state IS DISTINCT FROM previous
WINDOW in_order AS (PARTITION BY weighing_id ORDER BY change_id NULLS FIRST)
