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
mt AS (
    SELECT l.member_id, list_sort(list_distinct(list(c.skill_name))) AS skills
    FROM member_skill_links l JOIN skill_catalog c USING (skill_id)
    WHERE c.skill_name IN ('python', 'sql')
    GROUP BY l.member_id
)
SELECT CAST(row_number() OVER (ORDER BY cp.confidence_score DESC, cp.member_id) AS INTEGER) AS rank,
       cp.member_id, cp.member_name, cp.bio_or_comment, cp.last_active_date, cp.persona_type,
       cp.confidence_score, mt.skills
FROM cp JOIN mt USING (member_id)
WHERE len(mt.skills) = 2
