WITH o AS (
    SELECT persona_type, lag(persona_type) OVER w AS prev_persona, row_number() OVER w AS pos
    FROM persona_history
    WINDOW w AS (PARTITION BY member_id ORDER BY enrichment_version, persona_id)
)
SELECT prev_persona AS from_persona, persona_type AS to_persona, count(*) AS transitions
FROM o WHERE pos > 1 GROUP BY 1, 2
