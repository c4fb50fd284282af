WITH combinations AS (
    SELECT campaign_id, test, (generate_subscripts(entries, 1) - 1)::INTEGER AS position, unnest(entries) AS entry
    FROM (
        SELECT campaign_id, payload -> '$.variate_settings' AS test, json_extract(test, '$.combinations[*]') AS entries
        FROM current_campaigns
    )
)
SELECT campaign_id, position,
       entry ->> '$.id' AS combination_id,
       TRY_CAST(entry ->> '$.recipients' AS BIGINT) AS recipients,
       (test ->> '$.subject_lines[*]')[TRY_CAST(entry ->> '$.subject_line' AS UINTEGER) + 1] AS subject_line,
       (test ->> '$.contents[*]')[TRY_CAST(entry ->> '$.content_description' AS UINTEGER) + 1] AS content_description,
       (test ->> '$.from_names[*]')[TRY_CAST(entry ->> '$.from_name' AS UINTEGER) + 1] AS from_name,
       coalesce(combination_id = (test ->> '$.winning_combination_id'), false) AS is_winner
FROM combinations
