SELECT TRY_CAST(value ->> '$.authenticate' AS BOOLEAN) AS authenticate,
       TRY_CAST(value ->> '$.auto_footer' AS BOOLEAN) AS auto_footer,
       TRY_CAST(value ->> '$.auto_tweet' AS BOOLEAN) AS auto_tweet,
       TRY_CAST(value ->> '$.drag_and_drop' AS BOOLEAN) AS drag_and_drop,
       TRY_CAST(value ->> '$.fb_comments' AS BOOLEAN) AS fb_comments,
       value ->> '$.from_name' AS from_name,
       TRY_CAST(value ->> '$.inline_css' AS BOOLEAN) AS inline_css,
       value ->> '$.preview_text' AS preview_text,
       value ->> '$.reply_to' AS reply_to,
       value ->> '$.subject_line' AS subject_line,
       TRY_CAST(value ->> '$.template_id' AS BIGINT) AS template_id,
       TRY_CAST(value ->> '$.timewarp' AS BOOLEAN) AS timewarp,
       value ->> '$.title' AS title,
       TRY_CAST(value ->> '$.use_conversation' AS BOOLEAN) AS use_conversation
FROM (SELECT DISTINCT payload -> '$.settings' AS value FROM campaign_lines)
