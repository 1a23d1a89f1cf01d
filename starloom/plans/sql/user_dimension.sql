-- PM staff and tracker accounts conformed into one person list by e-mail.
WITH pm AS (
    SELECT person_id, lower(rtrim(email)) AS ek FROM pm_persons
), shared AS (
    SELECT ek, count(*) AS n FROM pm WHERE ek IS NOT NULL GROUP BY ek
), pmm AS (
    SELECT pm.person_id, pm.ek, CASE WHEN s.n = 1 THEN pm.ek END AS mk FROM pm LEFT JOIN shared s ON s.ek = pm.ek
), accounts AS (
    SELECT DISTINCT author_account FROM tracker_worklogs WHERE author_account IS NOT NULL
), mails AS (
    SELECT author_account, author_email FROM (
        SELECT author_account, author_email,
               row_number() OVER (PARTITION BY author_account ORDER BY worklog_id, author_email) AS rn
        FROM tracker_worklogs WHERE author_account IS NOT NULL AND author_email IS NOT NULL) WHERE rn = 1
), tr AS (
    SELECT a.author_account, lower(rtrim(m.author_email)) AS tk
    FROM accounts a LEFT JOIN mails m ON m.author_account = a.author_account
), rows AS (
    SELECT coalesce(p.person_id, -1) AS person_id, coalesce(t.author_account, 'N/A') AS tracker_account,
           coalesce(CASE WHEN p.person_id IS NOT NULL THEN p.ek ELSE t.tk END, 'N/A') AS email
    FROM pmm p FULL OUTER JOIN tr t ON p.mk = t.tk
)
SELECT * FROM rows
UNION ALL
SELECT -1, '<N/A>', '<N/A>'
WHERE NOT EXISTS (SELECT 1 FROM rows WHERE person_id = -1 AND tracker_account = '<N/A>')
