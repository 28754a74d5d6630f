WITH rules (place, kind, pattern, min_length, holding) AS (
    VALUES
        (1, 'assign', '([Pp][Aa][Ss][Ss][Ww]([Oo][Rr])?[Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]'
            || '|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])'
            || '["'']? *[:=] *["'']?[A-Za-z0-9+/_.=-]+', 1, '^[^:=]*[:=] *["'']?[^ "'']{6}'),
        (2, 'access', 'AKIA[A-Z0-9]+', 20, ''),
        (3, 'hex', '[0-9a-f]{24,}', 24, ''),
        (4, 'private_key', '-----BEGIN ([A-Z]+ )?PRIVATE KEY-----'
            || '([A-Za-z0-9+/=[:space:]]+-----END ([A-Z]+ )?PRIVATE KEY-----)?', 1, ''),
        (5, 'repository_token', 'gh[opsru]_[A-Za-z0-9]+', 40, ''),
        (6, 'chat_token', 'xox[abprs]-[A-Za-z0-9-]+', 24, ''),
        (7, 'payment_key', '[rs]k_live_[A-Za-z0-9]+', 24, ''),
        (8, 'web_token', 'eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+', 40, ''),
        (9, 'bearer', 'Bearer [A-Za-z0-9._~+/=-]+', 27, '[0-9]'),
        (10, 'url_password', '://[\w.%-]+:[^[:space:]:/@]+@', 1, '')
), pieces AS (
    SELECT doc_id, place, kind, min_length, holding,
        regexp_extract_all(text, pattern) AS matches, regexp_split_to_array(text, pattern) AS gaps
    FROM documents JOIN rules ON regexp_matches(text, pattern)
), matches AS (
    SELECT doc_id, place, kind, min_length, holding, matches[n] AS matched,
        sum(length(gaps[n]) + length(matches[n]))
            OVER (PARTITION BY doc_id, place ORDER BY n) AS stop
    FROM (SELECT *, generate_subscripts(matches, 1) AS n FROM pieces)
), spans AS (
    SELECT doc_id, place, stop - length(matched) AS start, concat_ws(':', kind, start, stop) AS span
    FROM matches WHERE strlen(matched) >= min_length AND regexp_matches(matched, holding)
)
SELECT doc_id,
    count(*) FILTER (place = 1) AS n_assign,
    count(*) FILTER (place = 2) AS n_access,
    count(*) FILTER (place = 3) AS n_hex,
    sha256(coalesce(string_agg(span, ',' ORDER BY start, place) FILTER (place <= 3), ''))
        AS base_sha256,
    coalesce(string_agg(span, ',' ORDER BY start, place), '') AS spans
FROM documents LEFT JOIN spans USING (doc_id) GROUP BY doc_id
