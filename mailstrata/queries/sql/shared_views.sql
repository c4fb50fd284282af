WITH RECURSIVE
entities(entity) AS (
    VALUES ('campaigns'), ('email_activity'), ('list_members'), ('lists'), ('reports'), ('unsubscribes')
),
lines AS (
    SELECT *,
           CASE WHEN json_valid(json_data) THEN json_normalize(json_data::JSON)::JSON END AS envelope,
           NOT regexp_matches(json_data, '\S') AS is_blank,
           envelope IS NULL AND NOT is_blank AS is_broken,
           arrived_at < TIMESTAMP '2025-04-01' AS is_initial
    FROM (
        SELECT 'campaigns' AS entity, * FROM stage_campaigns
        UNION ALL BY NAME SELECT 'email_activity' AS entity, * FROM stage_email_activity
        UNION ALL BY NAME SELECT * FROM stage_others
        WHERE entity IN ('list_members', 'lists', 'reports', 'unsubscribes')
    )
),
raw AS (
    SELECT entity, line_id, file_path, arrived_at, is_initial, envelope,
           envelope -> '$._airbyte_data' AS payload,
           TRY_CAST(CASE entity WHEN 'campaigns' THEN envelope ->> '$._airbyte_data.create_time'
                                WHEN 'email_activity' THEN envelope ->> '$._airbyte_data.timestamp' END
                    AS TIMESTAMP) AS record_time
    FROM lines
    WHERE envelope IS NOT NULL
),
-- Raw records beside the high-water mark of the initial load.
marked AS (
    SELECT *,
           max(record_time) FILTER (is_initial) OVER (PARTITION BY entity) AS mark,
           coalesce(record_time > mark, false) AS is_above_mark
    FROM raw
),
campaign_lines AS (
    SELECT line_id, is_initial, is_above_mark, envelope, payload,
           record_time AS create_time,
           TRY_CAST(envelope ->> '$._airbyte_extracted_at' AS BIGINT) AS extracted_millis,
           epoch_ms(extracted_millis) AS extracted_at,
           payload ->> '$.id' AS campaign_id,
           payload ->> '$.status' AS campaign_status,
           TRY_CAST(payload ->> '$.send_time' AS TIMESTAMP) AS send_time,
           TRY_CAST(payload ->> '$.emails_sent' AS BIGINT) AS emails_sent,
           payload ->> '$.recipients.list_id' AS list_id,
           payload ->> '$.recipients.list_name' AS list_name,
           TRY_CAST(payload ->> '$.report_summary.opens' AS BIGINT) AS opens,
           TRY_CAST(payload ->> '$.report_summary.unique_opens' AS BIGINT) AS unique_opens,
           TRY_CAST(payload ->> '$.report_summary.clicks' AS BIGINT) AS clicks,
           TRY_CAST(payload ->> '$.report_summary.open_rate' AS DOUBLE) AS open_rate,
           TRY_CAST(payload ->> '$.report_summary.ecommerce.total_orders' AS BIGINT) AS total_orders
    FROM marked
    WHERE entity = 'campaigns'
),
current_campaigns AS (
    SELECT * FROM campaign_lines
    WHERE campaign_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY extracted_millis DESC NULLS LAST, line_id DESC) = 1
),
campaign_tables(table_name, json_path) AS (
    VALUES ('campaign', '$'),
           ('campaign_delivery_status', '$._airbyte_data.delivery_status'),
           ('campaign_recipients', '$._airbyte_data.recipients'),
           ('campaign_reports', '$._airbyte_data.report_summary'),
           ('campaign_reports_ecommerce', '$._airbyte_data.report_summary.ecommerce'),
           ('campaign_settings', '$._airbyte_data.settings'),
           ('campaign_tracking', '$._airbyte_data.tracking')
),
-- For every campaign line and silver table, the JSON value that keys the line's row there.
campaign_values AS (
    SELECT table_name, line_id, is_initial, is_above_mark,
           coalesce(json_extract(envelope, json_path)::VARCHAR, 'missing') AS value
    FROM campaign_lines, campaign_tables
),
activity AS (
    SELECT line_id, arrived_at, is_initial, is_above_mark, envelope,
           payload ->> '$.action' AS action,
           payload ->> '$.campaign_id' AS campaign_id,
           payload ->> '$.email_address' AS email_address,
           payload ->> '$.email_id' AS email_id,
           payload ->> '$.ip' AS email_ip,
           payload ->> '$.list_id' AS list_id,
           TRY_CAST(payload ->> '$.list_is_active' AS BOOLEAN) AS list_is_active,
           record_time AS email_timestamp,
           payload ->> '$.url' AS email_url
    FROM marked
    WHERE entity = 'email_activity'
),
sightings AS (
    SELECT * FROM activity
    WHERE campaign_id IS NOT NULL AND email_id IS NOT NULL AND action IS NOT NULL AND email_timestamp IS NOT NULL
),
email_events AS (
    SELECT DISTINCT campaign_id, email_id, action, email_timestamp, email_url FROM sightings
),
-- Per email, the whole seconds from the campaign's sending to the first open since.
open_delays AS (
    SELECT campaign_id, email_id, date_diff('microsecond', send_time, min(email_timestamp)) // 1000000 AS delay
    FROM email_events JOIN current_campaigns USING (campaign_id)
    WHERE action = 'open' AND email_timestamp >= send_time
    GROUP BY campaign_id, email_id, send_time
),
past_months AS (
    SELECT n::INTEGER AS month_diff,
           TIMESTAMP '2025-07-01' - to_months(n::INTEGER) AS month_start,
           strftime(month_start, '%Y%m%dT000000-') || strftime(last_day(month_start), '%Y%m%dT235959') AS window_id
    FROM range(1, 13) offsets(n)
),
windowed_campaigns AS (
    SELECT * FROM current_campaigns JOIN past_months ON date_trunc('month', send_time) = month_start
),
documents AS (
    SELECT file_path, file_text,
           regexp_extract(file_path, '(?s)^(.*)/', 1) AS folder,
           CASE WHEN json_valid(file_text) THEN json_normalize(file_text::JSON)::JSON END AS document,
           CASE WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]')
                WHEN document IS NOT NULL THEN [document] END AS parts
    FROM landing_files
    WHERE suffix(file_path, '.json')
),
responses AS (
    SELECT file_path, folder, (generate_subscripts(parts, 1) - 1)::INTEGER AS response_index, unnest(parts) AS response
    FROM documents
),
listed_campaigns AS (
    SELECT file_path, response_index,
           (generate_subscripts(entries, 1) - 1)::INTEGER AS position,
           unnest(entries) ->> '$.id' AS campaign_id
    FROM (SELECT *, json_extract(response, '$.campaigns[*]') AS entries FROM responses WHERE folder = 'data/campaign')
),
landed_activity AS (
    SELECT file_path,
           email ->> '$.campaign_id' AS campaign_id,
           email ->> '$.list_id' AS list_id,
           TRY_CAST(email ->> '$.list_is_active' AS BOOLEAN) AS list_is_active,
           email ->> '$.email_id' AS email_id,
           email ->> '$.email_address' AS email_address,
           entry ->> '$.action' AS action,
           TRY_CAST(entry ->> '$.timestamp' AS TIMESTAMP) AS email_timestamp,
           entry ->> '$.ip' AS email_ip,
           entry ->> '$.url' AS email_url
    FROM (
        SELECT file_path, email, unnest(json_extract(email, '$.activity[*]')) AS entry
        FROM (
            SELECT file_path, unnest(json_extract(response, '$.emails[*]')) AS email
            FROM responses WHERE folder = 'data/email'
        )
    )
),
typed_fields AS (
    SELECT entity, kind, unnest(names) AS field
    FROM (VALUES
        ('email_activity', 'timestamp', ['timestamp']),
        ('email_activity', 'boolean', ['list_is_active']),
        ('campaigns', 'timestamp', ['create_time', 'send_time']),
        ('campaigns', 'number', [
            'emails_sent', 'web_id', 'delivery_status.emails_sent', 'delivery_status.emails_canceled',
            'recipients.recipient_count', 'report_summary.open_rate', 'report_summary.click_rate',
            'report_summary.opens', 'report_summary.unique_opens', 'report_summary.clicks',
            'report_summary.subscriber_clicks', 'report_summary.ecommerce.total_orders',
            'report_summary.ecommerce.total_revenue', 'report_summary.ecommerce.total_spent', 'settings.template_id']),
        ('campaigns', 'boolean', [
            'needs_block_refresh', 'resendable', 'delivery_status.enabled', 'delivery_status.can_cancel',
            'recipients.list_is_active', 'settings.authenticate', 'settings.auto_footer', 'settings.auto_tweet',
            'settings.drag_and_drop', 'settings.fb_comments', 'settings.inline_css', 'settings.timewarp',
            'settings.use_conversation', 'tracking.ecomm360', 'tracking.goal_tracking', 'tracking.html_clicks',
            'tracking.opens', 'tracking.text_clicks'])
    ) listed(entity, kind, names)
),
field_verdicts AS (
    SELECT entity, field, line_id,
           payload ->> ('$.' || field) AS text,
           CASE WHEN json_type(payload, '$.' || field) IS NULL THEN 'missing'
                WHEN text IS NULL THEN 'null'
                WHEN kind = 'timestamp' AND TRY_CAST(text AS TIMESTAMP) IS NOT NULL
                  OR kind = 'number' AND TRY_CAST(text AS DOUBLE) IS NOT NULL
                  OR kind = 'boolean' AND text IN ('true', 'false') THEN 'readable'
                ELSE 'unreadable' END AS verdict
    FROM typed_fields LEFT JOIN raw USING (entity)
)
