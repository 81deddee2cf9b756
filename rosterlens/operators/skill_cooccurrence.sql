WITH held AS (
    SELECT DISTINCT l.member_id, c.skill_name
    FROM member_skill_links l JOIN skill_catalog c USING (skill_id)
)
SELECT a.skill_name AS skill_a, b.skill_name AS skill_b, count(*) AS members
FROM held a JOIN held b ON a.member_id = b.member_id AND a.skill_name < b.skill_name
GROUP BY 1, 2
