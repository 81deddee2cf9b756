SELECT persona_type, count(*) AS member_count, avg(confidence_score) AS avg_confidence
FROM persona_history WHERE is_current
GROUP BY persona_type ORDER BY member_count DESC, persona_type
