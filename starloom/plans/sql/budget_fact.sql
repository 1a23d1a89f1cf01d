-- Budget per project: the first listed row's first custom field named exactly Budget, as a plain decimal.
WITH f AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY record_no) AS rn FROM pm_projects)
    WHERE rn = 1
), b AS (
    SELECT project_id, trim(list_filter(custom_fields, lambda x: x.name = 'Budget')[1].value) AS v FROM f
)
SELECT CAST(project_id AS BIGINT) AS project_id, CAST(round(CAST(v AS DECIMAL(38, 10)), 2) AS DECIMAL(9, 2)) AS budget
FROM b WHERE regexp_full_match(v, '[+-]?(\d+(\.\d*)?|\.\d+)')
