SELECT CAST(row_number() OVER (ORDER BY link_count DESC, skill_name) AS INTEGER) AS rank,
       skill_name, link_count
FROM (SELECT c.skill_name, count(*) AS link_count
      FROM member_skill_links l JOIN skill_catalog c USING (skill_id) GROUP BY c.skill_name)
ORDER BY rank LIMIT 10
