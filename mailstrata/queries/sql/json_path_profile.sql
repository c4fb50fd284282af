WITH RECURSIVE visited AS (
    SELECT entity, line_id, arrived_at, '$' AS path, payload AS value FROM raw WHERE payload IS NOT NULL
    UNION ALL
    SELECT entity, line_id, arrived_at,
           path || coalesce('.' || unnest(json_keys(value)), '[]'),
           unnest(json_extract(value, '$.*') || json_extract(value, '$[*]'))
    FROM visited
)
SELECT entity, path,
       CASE WHEN json_type(value) IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(json_type(value))
            WHEN json_type(value) = 'VARCHAR' THEN 'string'
            ELSE 'number' END AS json_type,
       count(*) AS n_values,
       count(DISTINCT line_id) AS n_lines,
       min(arrived_at) AS first_arrived,
       max(arrived_at) AS last_arrived
FROM visited
GROUP BY ALL
