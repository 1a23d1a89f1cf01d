-- People with a team for the planning cube, plus the unstaffed placeholder.
SELECT person_id, initials, team FROM pm_persons WHERE team IS NOT NULL AND team <> ''
UNION ALL SELECT -2, 'NN', 'N/A'
