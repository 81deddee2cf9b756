WITH sk AS (
    SELECT l.member_id, list_sort(list_distinct(list(c.skill_name))) AS skills
    FROM member_skill_links l JOIN skill_catalog c USING (skill_id)
    GROUP BY l.member_id
)
SELECT r.member_id, coalesce(sk.skills, []::VARCHAR[]) AS skills,
       CAST(len(coalesce(sk.skills, []::VARCHAR[])) AS INTEGER) AS skill_count
FROM member_roster r LEFT JOIN sk USING (member_id)
