-- Ledger codes with exactly one name, flagged as leaves when they only ever appear as accounts.
WITH pairs AS (
    SELECT trim(line1) AS code, trim(label) AS name, false AS is_account FROM ledger_lines
    UNION ALL SELECT trim(account), trim(line_label), true FROM ledger_lines WHERE trim(function_key) = '0'
    UNION ALL SELECT trim(line2), trim(line_label), false FROM ledger_lines WHERE trim(function_key) IN ('1', '2')
)
SELECT code AS account, min(name) AS account_name,
       CAST(CASE WHEN bool_and(is_account) THEN 1 ELSE 0 END AS SMALLINT) AS is_leaf
FROM pairs WHERE code IS NOT NULL AND code <> ''
GROUP BY code HAVING count(DISTINCT name) = 1
