WITH m AS (
    SELECT member_id, count(*) AS persona_rows, count(*) FILTER (WHERE is_current) AS current_rows
    FROM persona_history GROUP BY member_id
), c AS (
    SELECT m.*, (r.member_id IS NOT NULL) AS in_roster
    FROM m LEFT JOIN member_roster r USING (member_id)
)
SELECT member_id, persona_rows, current_rows, in_roster,
       CASE WHEN NOT in_roster THEN 'orphan' WHEN current_rows = 0 THEN 'no_current' ELSE 'several_current' END AS problem
FROM c WHERE NOT in_roster OR current_rows <> 1
