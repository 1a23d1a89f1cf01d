-- Every root-to-account path of the ledger hierarchy in ten level columns, with distance and depth.
WITH RECURSIVE pairs AS (
    SELECT trim(line1) AS code, trim(label) AS name FROM ledger_lines
    UNION ALL SELECT trim(account), trim(line_label) FROM ledger_lines WHERE trim(function_key) = '0'
    UNION ALL SELECT trim(line2), trim(line_label) FROM ledger_lines WHERE trim(function_key) IN ('1', '2')
), acc AS (
    SELECT code AS account FROM pairs WHERE code IS NOT NULL AND code <> ''
    GROUP BY code HAVING count(DISTINCT name) = 1
), e AS (
    SELECT DISTINCT parent_account, child_account FROM (
        SELECT trim(line1) AS parent_account, trim(account) AS child_account FROM ledger_lines
        WHERE trim(function_key) = '0'
        UNION SELECT trim(line1), trim(line2) FROM ledger_lines WHERE trim(function_key) IN ('1', '2'))
    WHERE parent_account IN (SELECT account FROM acc) AND child_account IN (SELECT account FROM acc)
), up(account, node, path) AS (
    SELECT account, account, [account] FROM acc
    UNION ALL
    SELECT u.account, e.parent_account, list_append(u.path, e.parent_account)
    FROM up u JOIN e ON e.child_account = u.node
    WHERE NOT list_contains(u.path, e.parent_account)
), paths AS (
    SELECT account, list_reverse(path) AS p FROM up
    WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.child_account = up.node)
)
SELECT account, p[1] AS level_0, p[2] AS level_1, p[3] AS level_2, p[4] AS level_3, p[5] AS level_4,
       p[6] AS level_5, p[7] AS level_6, p[8] AS level_7, p[9] AS level_8, p[10] AS level_9,
       CAST(len(p) - 1 AS INTEGER) AS distance, CAST(len(p) AS INTEGER) AS depth
FROM paths
