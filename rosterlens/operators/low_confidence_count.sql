SELECT count(*) FILTER (WHERE confidence_score < 0.5) AS low_confidence_count
FROM persona_history WHERE is_current
