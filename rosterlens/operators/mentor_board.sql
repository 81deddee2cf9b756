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
),
m AS (
    SELECT cp.*, coalesce(st.skills_text, '') AS skills_text, coalesce(st.link_count, 0) AS link_count,
           CAST(floor(((epoch(TIMESTAMPTZ '2026-12-31 12:00:00+00')) - (last_active_date - DATE '1970-01-01') * 86400.0) / 86400.0) AS BIGINT) AS days
    FROM cp LEFT JOIN st USING (member_id)
    WHERE persona_type = 'Mentor Material' AND confidence_score >= 0.6
),
s AS (
    SELECT *, confidence_score
              * (CASE WHEN days IS NULL THEN 0.5 ELSE greatest(0.1, 1.0 - days / 365.0) END)
              * least(1.0, 0.5 + 0.1 * link_count) AS ranking_score
    FROM m
)
SELECT CAST(row_number() OVER (ORDER BY ranking_score DESC, member_id) AS INTEGER) AS rank,
       member_id, member_name, confidence_score, ranking_score,
       strftime(last_active_date, '%Y-%m-%d') AS last_active_date, skills_text
FROM s
