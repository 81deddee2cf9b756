SELECT []::VARCHAR[] AS missing_columns, count(*) AS row_count, 3 AS column_count, true AS ok
FROM profile_rows
