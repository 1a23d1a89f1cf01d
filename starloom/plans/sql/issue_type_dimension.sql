-- Distinct issue types found on issues, one spelling per type, plus the unknown member.
SELECT issue_type.id AS issue_type_id, min(rtrim(issue_type.name)) AS issue_type_name
FROM tracker_issues WHERE issue_type.id IS NOT NULL GROUP BY 1
UNION ALL SELECT -1, '<N/A>'
