SELECT file_path,
       CASE WHEN NOT regexp_matches(file_text, '\S') THEN 'empty' WHEN document IS NULL THEN 'invalid' ELSE 'loaded' END
           AS status,
       coalesce(json_type(document) = 'ARRAY', false) AS outer_array,
       coalesce(len(parts), 0) AS n_rows
FROM documents
