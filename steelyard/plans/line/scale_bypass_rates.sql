WITH stops AS (
    SELECT *, list_position([22, 26, 27, 48, 49], scale_no) AS place
    FROM weighings WHERE element_id <> 0 AND place IS NOT NULL
), journeys AS (
    SELECT min(dt_created)::DATE AS report_date, list(DISTINCT place) AS visited,
        unnest(range(min(place) + 1, max(place))) AS inner_place
    FROM stops GROUP BY element_id
)
SELECT report_date, [22, 26, 27, 48, 49][inner_place] AS scale_no, count(*) AS passed,
    count(*) FILTER (inner_place NOT IN visited) AS missed,
    (100000 * missed // passed * 0.001)::DECIMAL(10, 2) AS percent_missed
FROM journeys GROUP BY report_date, scale_no
