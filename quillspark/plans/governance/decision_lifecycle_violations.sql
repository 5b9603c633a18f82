SELECT record_id, status, impact_level, violation FROM (
    SELECT record_id, status, impact_level, CASE
    WHEN status = 'draft' THEN CASE WHEN dates.approved IS NOT NULL OR dates.shipped IS NOT NULL OR dates.resolved IS NOT NULL
                                    THEN 'draft_has_dates' END
    WHEN status = 'abandoned' THEN CASE WHEN dates.approved IS NOT NULL OR dates.shipped IS NOT NULL
                                        THEN 'abandoned_has_dates' END
    WHEN dates.approved IS NULL THEN 'missing_approval'
    WHEN status IN ('shipped', 'closed', 'reverted') AND dates.shipped IS NULL THEN 'missing_ship_date'
    WHEN status IN ('shipped', 'closed', 'reverted') AND impact_level IN ('medium', 'high')
         AND monitoring.ship_check IS NULL THEN 'missing_ship_check'
    WHEN status IN ('shipped', 'closed', 'reverted') AND monitoring.outcome_check IS NULL THEN 'missing_outcome_check'
    WHEN status IN ('closed', 'reverted') AND dates.resolved IS NULL THEN 'missing_resolved'
    WHEN status IN ('closed', 'reverted') AND monitoring.outcome_check.outcome IS NULL THEN 'missing_outcome'
    WHEN status = 'reverted' AND monitoring.outcome_check.outcome <> 'rollback' THEN 'revert_without_rollback'
    WHEN status = 'closed' AND monitoring.outcome_check.outcome = 'rollback' THEN 'closed_with_rollback'
END AS violation FROM decision_records) WHERE violation IS NOT NULL
