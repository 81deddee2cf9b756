SELECT min(row_id) AS first_row_id, count(*) AS copies, count(DISTINCT source_file) AS files,
       max(loaded_at) AS last_loaded_at
FROM profile_rows
GROUP BY member_name, bio_or_comment, last_active_date
HAVING count(*) >= 2
