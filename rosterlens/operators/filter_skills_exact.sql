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
sk AS (
    SELECT l.member_id, list_sort(list_distinct(list(c.skill_name))) AS skills
    FROM member_skill_links l JOIN skill_catalog c USING (skill_id)
    GROUP BY l.member_id
)
SELECT cp.member_id, cp.member_name, cp.persona_type, cp.confidence_score, coalesce(sk.skills, []::VARCHAR[]) AS skills
FROM cp LEFT JOIN sk USING (member_id)
WHERE list_contains(list_transform(coalesce(sk.skills, []::VARCHAR[]), lambda s: lower(s)), 'python')
  AND list_contains(list_transform(coalesce(sk.skills, []::VARCHAR[]), lambda s: lower(s)), 'sql')
