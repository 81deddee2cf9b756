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
held AS (
    SELECT DISTINCT l.member_id, c.skill_name
    FROM member_skill_links l JOIN skill_catalog c USING (skill_id)
),
counts AS (
    SELECT h.skill_name,
           count(*) FILTER (WHERE cp.persona_type = 'Mentor Material' AND cp.confidence_score >= 0.6) AS mentors,
           count(*) FILTER (WHERE cp.persona_type = 'Needs Guidance') AS mentees
    FROM held h JOIN cp USING (member_id)
    GROUP BY h.skill_name
)
SELECT skill_name, mentors, mentees,
       CASE WHEN mentees > 0 THEN mentors / mentees END AS mentors_per_mentee
FROM counts WHERE mentors > 0 OR mentees > 0
