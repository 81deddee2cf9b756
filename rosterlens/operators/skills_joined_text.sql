WITH st AS (
    SELECT l.member_id, string_agg(c.skill_name, ', ' ORDER BY c.skill_name) AS skills_text,
           count(*) AS link_count
    FROM member_skill_links l JOIN skill_catalog c USING (skill_id)
    GROUP BY l.member_id
)
SELECT r.member_id, coalesce(st.skills_text, '') AS skills_text,
       CAST(coalesce(st.link_count, 0) AS INTEGER) AS link_count
FROM member_roster r LEFT JOIN st USING (member_id)
