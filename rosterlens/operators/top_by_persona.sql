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
),
t AS (
    SELECT CAST(row_number() OVER (ORDER BY confidence_score DESC, member_id) AS INTEGER) AS rank, cp.*
    FROM cp WHERE persona_type = 'Expert Contributor'
)
SELECT t.rank, t.member_id, t.member_name, t.bio_or_comment, t.last_active_date, t.persona_type,
       t.confidence_score, t.reasoning, coalesce(sk.skills, []::VARCHAR[]) AS skills
FROM t LEFT JOIN sk USING (member_id)
WHERE t.rank <= 10
