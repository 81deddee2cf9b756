SELECT 'persona_history.member_id->member_roster.member_id' AS relation, count(*) AS checked_rows,
       count(*) FILTER (WHERE member_id NOT IN (SELECT member_id FROM member_roster WHERE member_id IS NOT NULL)) AS orphan_rows
FROM persona_history WHERE member_id IS NOT NULL
UNION ALL
SELECT 'member_skill_links.member_id->member_roster.member_id' AS relation, count(*) AS checked_rows,
       count(*) FILTER (WHERE member_id NOT IN (SELECT member_id FROM member_roster WHERE member_id IS NOT NULL)) AS orphan_rows
FROM member_skill_links WHERE member_id IS NOT NULL
UNION ALL
SELECT 'member_skill_links.skill_id->skill_catalog.skill_id' AS relation, count(*) AS checked_rows,
       count(*) FILTER (WHERE skill_id NOT IN (SELECT skill_id FROM skill_catalog WHERE skill_id IS NOT NULL)) AS orphan_rows
FROM member_skill_links WHERE skill_id IS NOT NULL
UNION ALL
SELECT 'persona_history.enrichment_version->run_ledger.run_id' AS relation, count(*) AS checked_rows,
       count(*) FILTER (WHERE enrichment_version NOT IN (SELECT run_id FROM run_ledger WHERE run_id IS NOT NULL)) AS orphan_rows
FROM persona_history WHERE enrichment_version IS NOT NULL
UNION ALL
SELECT 'member_skill_links.enrichment_version->run_ledger.run_id' AS relation, count(*) AS checked_rows,
       count(*) FILTER (WHERE enrichment_version NOT IN (SELECT run_id FROM run_ledger WHERE run_id IS NOT NULL)) AS orphan_rows
FROM member_skill_links WHERE enrichment_version IS NOT NULL
UNION ALL
SELECT 'processing_log.member_id->member_roster.member_id' AS relation, count(*) AS checked_rows,
       count(*) FILTER (WHERE member_id NOT IN (SELECT member_id FROM member_roster WHERE member_id IS NOT NULL)) AS orphan_rows
FROM processing_log WHERE member_id IS NOT NULL
UNION ALL
SELECT 'model_replies.run_id->run_ledger.run_id' AS relation, count(*) AS checked_rows,
       count(*) FILTER (WHERE run_id NOT IN (SELECT run_id FROM run_ledger WHERE run_id IS NOT NULL)) AS orphan_rows
FROM model_replies WHERE run_id IS NOT NULL
UNION ALL
SELECT 'model_replies.row_id->profile_rows.row_id' AS relation, count(*) AS checked_rows,
       count(*) FILTER (WHERE row_id NOT IN (SELECT row_id FROM profile_rows WHERE row_id IS NOT NULL)) AS orphan_rows
FROM model_replies WHERE row_id IS NOT NULL
UNION ALL
SELECT 'run_ledger.prompt_version->prompt_versions.prompt_version' AS relation, count(*) AS checked_rows,
       count(*) FILTER (WHERE prompt_version NOT IN (SELECT prompt_version FROM prompt_versions WHERE prompt_version IS NOT NULL)) AS orphan_rows
FROM run_ledger WHERE prompt_version IS NOT NULL
