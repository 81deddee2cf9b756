WITH o AS (
    SELECT member_id, persona_type, confidence_score,
           row_number() OVER w AS pos, lag(persona_type) OVER w AS prev_persona,
           count(*) OVER (PARTITION BY member_id) AS n
    FROM persona_history
    WINDOW w AS (PARTITION BY member_id ORDER BY enrichment_version, persona_id)
)
SELECT member_id, max(n) AS versions,
       max(confidence_score) FILTER (WHERE pos = 1) AS first_confidence,
       max(confidence_score) FILTER (WHERE pos = n) AS last_confidence,
       max(confidence_score) FILTER (WHERE pos = n) - max(confidence_score) FILTER (WHERE pos = 1) AS delta,
       count(*) FILTER (WHERE pos > 1 AND prev_persona <> persona_type) AS label_changes
FROM o GROUP BY member_id HAVING max(n) >= 2
