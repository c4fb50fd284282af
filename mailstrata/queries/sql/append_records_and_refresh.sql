WITH facts AS (
    SELECT entity, count(line_id) AS fact_rows_before, max(record_time) AS mark_before
    FROM entities LEFT JOIN (SELECT * FROM raw WHERE is_initial) USING (entity)
    WHERE entity IN ('campaigns', 'email_activity')
    GROUP BY entity
),
entered AS (
    SELECT entity, record_id,
           CASE WHEN json_valid(json_text) THEN json_text::JSON END AS envelope,
           TRY_CAST(envelope ->> if(entity = 'campaigns', '$._airbyte_data.create_time', '$._airbyte_data.timestamp')
                    AS TIMESTAMP) AS record_time
    FROM manual_records
)
SELECT entity,
       count(envelope) AS n_appended,
       count(record_id) - count(envelope) AS n_rejected,
       fact_rows_before,
       fact_rows_before + count(*) FILTER (record_time > mark_before) AS fact_rows_after,
       mark_before,
       coalesce(max(record_time) FILTER (record_time > mark_before), mark_before) AS mark_after
FROM facts LEFT JOIN entered USING (entity)
GROUP BY entity, fact_rows_before, mark_before
