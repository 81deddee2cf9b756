SELECT r.member_id, l.skill_id, l.enrichment_version, c.skill_name
FROM member_roster r
LEFT JOIN member_skill_links l USING (member_id)
LEFT JOIN skill_catalog c ON c.skill_id = l.skill_id
