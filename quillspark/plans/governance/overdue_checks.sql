WITH c AS (SELECT record_id, author AS owner, 'ship_check' AS "check", monitoring.ship_check.due AS due,
                  monitoring.ship_check.done AS done FROM decision_records
           UNION ALL SELECT record_id, author, 'outcome_check', monitoring.outcome_check.due,
                  monitoring.outcome_check.done FROM decision_records)
SELECT record_id, "check", due, date_diff('day', due, DATE '2025-01-01')::BIGINT AS days_overdue, owner
FROM c WHERE done = false AND due < DATE '2025-01-01'
