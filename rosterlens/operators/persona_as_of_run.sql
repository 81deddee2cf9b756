SELECT h.member_id, h.persona_type, h.confidence_score, h.enrichment_version
FROM persona_history h JOIN member_roster r USING (member_id)
WHERE h.enrichment_version <= 10
QUALIFY row_number() OVER (PARTITION BY h.member_id ORDER BY h.enrichment_version DESC, h.persona_id DESC) = 1
