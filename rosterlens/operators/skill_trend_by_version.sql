SELECT t.enrichment_version, t.skill_name, t.members, r.run_timestamp
FROM (SELECT l.enrichment_version, c.skill_name, count(DISTINCT l.member_id) AS members
      FROM member_skill_links l JOIN skill_catalog c USING (skill_id)
      GROUP BY l.enrichment_version, c.skill_name) t
LEFT JOIN run_ledger r ON r.run_id = t.enrichment_version
