SELECT entity, line_id,
       payload::VARCHAR AS payload,
       CASE WHEN json_type(raw.payload) = 'OBJECT' THEN len(json_keys(raw.payload))::INTEGER END AS n_fields,
       envelope ->> '$._airbyte_raw_id' AS raw_id,
       TRY_CAST(envelope ->> '$._airbyte_generation_id' AS BIGINT) AS generation_id,
       epoch_ms(TRY_CAST(envelope ->> '$._airbyte_extracted_at' AS BIGINT)) AS extracted_at,
       TRY_CAST(envelope ->> '$._airbyte_meta.sync_id' AS BIGINT) AS sync_id
FROM raw
