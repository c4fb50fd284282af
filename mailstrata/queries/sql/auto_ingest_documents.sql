SELECT file_path,
       response_index AS position,
       response::VARCHAR AS raw,
       TRY_CAST(response ->> '$.total_items' AS BIGINT) AS total_items
FROM responses
WHERE folder IN ('data/campaign', 'data/email')
