SELECT row_id AS row_index, CASE WHEN CASE WHEN member_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE member_name END IS NULL THEN 'Missing member name' WHEN CASE WHEN bio_or_comment IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE bio_or_comment END IS NULL THEN 'Missing bio/comment' END AS error,
       MAP {'member_name': CASE WHEN member_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE member_name END, 'bio_or_comment': CASE WHEN bio_or_comment IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE bio_or_comment END,
            'last_active_date': CASE WHEN last_active_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE last_active_date END} AS raw_data
FROM profile_rows WHERE (CASE WHEN CASE WHEN member_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE member_name END IS NULL THEN 'Missing member name' WHEN CASE WHEN bio_or_comment IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE bio_or_comment END IS NULL THEN 'Missing bio/comment' END) IS NOT NULL
