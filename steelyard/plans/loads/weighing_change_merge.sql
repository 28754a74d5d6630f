WITH stored AS (
    SELECT DISTINCT * FROM weighings
), latest AS (
    SELECT * FROM weighing_changes
    QUALIFY row_number() OVER (PARTITION BY weighing_id ORDER BY change_id DESC) = 1
), merged AS (
    SELECT * FROM stored ANTI JOIN latest USING (weighing_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (change_id, is_deleted) FROM latest WHERE NOT is_deleted
)
SELECT *, 'kept' AS merge_action FROM (FROM merged INTERSECT FROM stored)
UNION ALL
SELECT *, if(weighing_id IN (SELECT weighing_id FROM stored), 'updated', 'inserted')
FROM (FROM merged EXCEPT FROM stored)
