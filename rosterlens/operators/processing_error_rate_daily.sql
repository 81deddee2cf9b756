SELECT CAST(timezone('UTC', logged_at) AS DATE) AS log_day, processing_stage, count(*) AS total,
       count(*) FILTER (WHERE status = 'error') AS errors,
       count(*) FILTER (WHERE status = 'error') / count(*) AS error_rate,
       count(*) FILTER (WHERE member_id IS NULL) AS missing_member
FROM processing_log GROUP BY 1, 2
