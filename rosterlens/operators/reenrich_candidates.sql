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
j AS (
    SELECT r.member_id, r.member_name, r.updated_at, cur.persona_type, cur.confidence_score,
           cur.created_at AS persona_created_at
    FROM member_roster r LEFT JOIN cur USING (member_id)
),
k AS (
    SELECT member_id, member_name,
           CASE WHEN persona_type IS NULL THEN 'never_enriched'
                WHEN persona_type IN ('Unknown', 'Error') THEN 'failed'
                WHEN persona_type NOT IN ('Mentor Material', 'Needs Guidance', 'Passive', 'Active Learner',
                                          'Expert Contributor') THEN 'off_list'
                WHEN confidence_score < 0.5 THEN 'low_confidence'
                WHEN updated_at > persona_created_at THEN 'stale' END AS reason,
           persona_type, confidence_score
    FROM j
)
SELECT * FROM k WHERE reason IS NOT NULL
