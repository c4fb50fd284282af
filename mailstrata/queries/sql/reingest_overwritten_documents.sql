WITH versions AS (
    SELECT file_path, write_id, modified_at, file_text::JSON AS document
    FROM (SELECT * FROM landing_writes
          WHERE regexp_full_match(file_path, 'data/(campaign|email)/[^/]*\.json') AND json_valid(file_text)
          QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY modified_at DESC, write_id DESC) = 1)
),
stripped AS (
    SELECT *, if(json_type(document) = 'ARRAY', json_extract(document, '$[*]'), [document]) AS parts FROM versions
)
SELECT file_path, (generate_subscripts(parts, 1) - 1)::INTEGER AS position, write_id, modified_at,
       unnest(parts)::VARCHAR AS raw, TRY_CAST(unnest(parts) ->> '$.total_items' AS BIGINT) AS total_items
FROM stripped
