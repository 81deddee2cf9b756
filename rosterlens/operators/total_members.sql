SELECT count(*) AS total_members FROM member_roster
