-- Parent-child edges between report lines and accounts whose both ends are known ledger codes.
WITH pairs AS (
    SELECT trim(line1) AS code, trim(label) AS name FROM ledger_lines
    UNION ALL SELECT trim(account), trim(line_label) FROM ledger_lines WHERE trim(function_key) = '0'
    UNION ALL SELECT trim(line2), trim(line_label) FROM ledger_lines WHERE trim(function_key) IN ('1', '2')
), acc AS (
    SELECT code AS account FROM pairs WHERE code IS NOT NULL AND code <> ''
    GROUP BY code HAVING count(DISTINCT name) = 1
), e AS (
    SELECT trim(line1) AS parent_account, trim(account) AS child_account FROM ledger_lines WHERE trim(function_key) = '0'
    UNION SELECT trim(line1), trim(line2) FROM ledger_lines WHERE trim(function_key) IN ('1', '2')
)
SELECT DISTINCT parent_account, child_account FROM e
WHERE parent_account IN (SELECT account FROM acc) AND child_account IN (SELECT account FROM acc)
