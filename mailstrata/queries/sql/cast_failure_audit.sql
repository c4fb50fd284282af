SELECT entity, field,
       count(line_id) FILTER (verdict = 'missing') AS n_missing,
       count(line_id) FILTER (verdict = 'null') AS n_null,
       count(line_id) FILTER (verdict = 'readable') AS n_readable,
       count(line_id) FILTER (verdict = 'unreadable') AS n_unreadable,
       min(line_id) FILTER (verdict = 'unreadable') AS first_bad_line_id
FROM field_verdicts
GROUP BY entity, field
