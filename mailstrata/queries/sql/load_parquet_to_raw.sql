SELECT *, (log_time IS NOT NULL)::INT + (log_item IS NOT NULL)::INT + (log_description IS NOT NULL)::INT AS n_fields
FROM run_log
