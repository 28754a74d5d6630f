WITH split AS (
    SELECT line_id, raw_line,
        list_transform(
            string_split(raw_line, ';'),
            lambda field: if(upper(trim(field, ' ')) IN ('', 'NULL'), NULL, trim(field, ' '))
        ) AS f
    FROM weighing_dumps
), typed AS (
    SELECT *,
        if(f[1] ~ '^-?\d+$', try_cast(f[1] AS BIGINT), NULL) AS weighing_id,
        if(f[2] ~ '^-?\d+$', try_cast(f[2] AS BIGINT), NULL) AS element_id,
        if(f[3] ~ '^-?\d+$', try_cast(f[3] AS INT), NULL) AS scale_no,
        if(f[4] ~ '^-?\d+$', try_cast(f[4] AS INT), NULL) AS mode_code,
        if(f[5] ~ '^-?\d+(\.\d\d?)?$', try_cast(f[5] AS DECIMAL(10, 2)), NULL) AS netto_weight,
        if(
            f[6] ~ '^-?\d+(\.\d+)?$' AND isfinite(try_cast(f[6] AS DOUBLE)),
            try_cast(f[6] AS DOUBLE), NULL
        ) AS tarra,
        if(
            f[7] ~ '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{3})?$' AND f[7] >= '0001',
            try_cast(f[7] AS TIMESTAMP), NULL
        ) AS dt_created
    FROM split
), judged AS (
    SELECT line_id,
        CASE
            WHEN raw_line IS NULL OR trim(raw_line, ' ') = '' THEN 'blank'
            WHEN f[1] = 'weighing_id' THEN 'header'
            WHEN len(f) <> 7 THEN 'field_count'
            WHEN list_transform(f, lambda field: field IS NULL) <> [
                weighing_id IS NULL, element_id IS NULL, scale_no IS NULL, mode_code IS NULL,
                netto_weight IS NULL, tarra IS NULL, dt_created IS NULL
            ] THEN 'bad_value'
            WHEN weighing_id IS NULL OR scale_no IS NULL OR dt_created IS NULL THEN 'missing_value'
            ELSE 'ok'
        END AS line_status
    FROM typed
)
SELECT judged.*, typed.* EXCLUDE (line_id, raw_line, f)
FROM judged LEFT JOIN typed ON judged.line_id = typed.line_id AND line_status = 'ok'
