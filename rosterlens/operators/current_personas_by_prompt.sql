SELECT r.prompt_version, r.model_name, h.persona_type, count(*) AS rows,
       avg(h.confidence_score) AS avg_confidence
FROM persona_history h LEFT JOIN run_ledger r ON r.run_id = h.enrichment_version
WHERE h.is_current
GROUP BY 1, 2, 3
