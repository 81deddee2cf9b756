SELECT l.member_id, l.skill_id, l.enrichment_version, c.skill_name
FROM member_skill_links l JOIN skill_catalog c USING (skill_id)
WHERE c.skill_name IN ('python', 'options', 'r')
