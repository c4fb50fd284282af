SELECT entity, line_id, record_time,
       CASE WHEN record_time IS NULL THEN 'no_time'
            WHEN mark IS NULL THEN 'no_mark'
            WHEN record_time = mark THEN 'tie'
            ELSE 'late' END AS reason,
       CASE WHEN EXISTS (FROM raw s WHERE s.is_initial AND s.entity = m.entity AND s.envelope = m.envelope)
                THEN 'envelope'
            WHEN EXISTS (FROM raw s WHERE s.is_initial AND s.entity = m.entity AND s.payload = m.payload)
                THEN 'payload'
            ELSE 'no' END AS already_stored
FROM marked m
WHERE entity IN ('campaigns', 'email_activity') AND NOT is_initial AND NOT is_above_mark
