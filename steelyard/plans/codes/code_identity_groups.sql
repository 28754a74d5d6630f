WITH RECURSIVE uses AS MATERIALIZED (
    SELECT DISTINCT element_id,
        translate(
            trim(matrix_karkas, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
        ) AS clean_code
    FROM carcasses WHERE element_id IS NOT NULL
), anchored AS (
    SELECT element_id, min(element_id) OVER (PARTITION BY clean_code) AS anchor
    FROM uses WHERE clean_code <> ''
), links AS MATERIALIZED (
    SELECT element_id AS a, anchor AS b FROM anchored UNION SELECT anchor, element_id FROM anchored
), reached AS (
    SELECT element_id, element_id AS origin FROM uses
    UNION
    SELECT b, origin FROM reached JOIN links ON a = element_id WHERE origin < b
), grouped AS (
    SELECT element_id, min(origin) AS group_id FROM reached GROUP BY element_id
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM grouped
