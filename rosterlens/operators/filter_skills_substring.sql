WITH cur AS (
    SELECT member_id, persona_id, persona_type, confidence_score, reasoning, created_at
    FROM persona_history
    WHERE is_current
    QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY persona_id DESC) = 1
),
cp AS (
    SELECT r.member_id, r.member_name, r.bio_or_comment, r.last_active_date,
           c.persona_type, c.confidence_score, c.reasoning
    FROM member_roster r JOIN cur c USING (member_id)
),
st AS (
    SELECT l.member_id, string_agg(c.skill_name, ', ' ORDER BY c.skill_name) AS skills_text,
           count(*) AS link_count
    FROM member_skill_links l JOIN skill_catalog c USING (skill_id)
    GROUP BY l.member_id
)
SELECT cp.member_id, cp.member_name, cp.persona_type, cp.confidence_score, coalesce(st.skills_text, '') AS skills_text
FROM cp LEFT JOIN st USING (member_id)
WHERE contains(lower(coalesce(st.skills_text, '')), 'python') AND contains(lower(coalesce(st.skills_text, '')), 'r')
