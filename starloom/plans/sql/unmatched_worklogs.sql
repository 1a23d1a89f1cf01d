-- Tracker worklogs without a booking, and whether an unmatched booking differs in one respect only.
WITH r AS MATERIALIZED (
    SELECT * FROM $(reconcile_worklogs)
), t AS (
    SELECT tracker_person_id AS person_id, tracker_date_key AS date_key, lower(trim(coalesce(tracker_issue_key, ''))) AS issue_key,
           lower(trim(coalesce(tracker_comment, ''))) AS comment, sum(tracker_minutes)::DECIMAL(18, 2) AS minutes
    FROM r WHERE state = 'tracker_only' GROUP BY ALL
), p AS (
    SELECT pm_person_id AS person_id, pm_date_key AS date_key, lower(trim(coalesce(pm_issue_key, ''))) AS issue_key,
           lower(trim(coalesce(pm_comment, ''))) AS comment
    FROM r WHERE state = 'pm_only' AND pm_person_id <> -1
)
SELECT t.*,
       EXISTS (SELECT 1 FROM p WHERE (p.person_id, p.issue_key, p.comment) = (t.person_id, t.issue_key, t.comment)) AS other_day,
       EXISTS (SELECT 1 FROM p WHERE (p.person_id, p.comment) = (t.person_id, t.comment) AND p.date_key IS NOT DISTINCT FROM t.date_key) AS other_issue,
       EXISTS (SELECT 1 FROM p WHERE (p.person_id, p.issue_key) = (t.person_id, t.issue_key) AND p.date_key IS NOT DISTINCT FROM t.date_key) AS other_comment
FROM t
