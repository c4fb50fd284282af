SELECT entity, sync_id,
       count(*) AS n_records,
       count(DISTINCT envelope) AS n_envelopes,
       count(DISTINCT payload) AS n_payloads,
       if(sync_id IS NULL, NULL, count(DISTINCT payload) FILTER (sync_id = first_sync_id)) AS n_new_payloads,
       count(*) FILTER (json_array_length(envelope, '$._airbyte_meta.changes') > 0) AS n_with_changes,
       max(arrived_at) AS last_arrived
FROM (
    SELECT *,
           TRY_CAST(envelope ->> '$._airbyte_meta.sync_id' AS BIGINT) AS sync_id,
           min(sync_id) OVER (PARTITION BY entity, payload) AS first_sync_id
    FROM raw
    WHERE entity IN ('campaigns', 'email_activity')
)
GROUP BY entity, sync_id
