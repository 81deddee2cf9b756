SELECT avg(confidence_score) AS average_confidence FROM persona_history WHERE is_current
