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
depth AS (SELECT member_id, count(*) AS versions, min(created_at) AS first_enriched, max(created_at) AS last_enriched
          FROM persona_history GROUP BY member_id),
errs AS (SELECT member_id, count(*) AS log_errors FROM processing_log WHERE status = 'error' GROUP BY member_id)
SELECT r.member_id, r.member_name, r.last_active_date, cur.persona_type, cur.confidence_score,
       coalesce(depth.versions, 0) AS versions, depth.first_enriched, depth.last_enriched,
       coalesce(sk.skills, []::VARCHAR[]) AS skills, coalesce(errs.log_errors, 0) AS log_errors
FROM member_roster r
LEFT JOIN cur USING (member_id) LEFT JOIN depth USING (member_id)
LEFT JOIN sk USING (member_id) LEFT JOIN errs USING (member_id)
