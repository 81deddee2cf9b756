WITH t AS (
    SELECT row_id, member_name, array_to_string(list_transform(regexp_extract_all(regexp_replace(regexp_replace(member_name, '^[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '(\pL+|\PL+)'), lambda x: CASE WHEN regexp_matches(x, '^\pL') THEN upper(left(x, 1)) || lower(substr(x, 2)) ELSE x END), '') AS clean_name FROM profile_rows WHERE (CASE WHEN CASE WHEN member_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE member_name END IS NULL THEN 'Missing member name' WHEN CASE WHEN bio_or_comment IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE bio_or_comment END IS NULL THEN 'Missing bio/comment' END) IS NULL
)
SELECT clean_name, count(*) AS line_count, count(DISTINCT member_name) AS spellings,
       min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM t GROUP BY clean_name HAVING count(*) >= 2
