WITH s AS (SELECT *, string_split_regex(body, '\r?\n') AS lines FROM decision_records),
h AS (SELECT *, list_position(list_transform(lines, lambda x: lower(regexp_replace(x, '^\s+|\s+$', '', 'g')) = '## rollback plan'), true) AS hit FROM s),
a AS (SELECT *, CASE WHEN hit IS NOT NULL AND hit > 0 THEN lines[hit + 1:] END AS after FROM h),
b AS (SELECT *, list_position(list_transform(after, lambda x: starts_with(x, '## ')), true) AS stop FROM a),
t AS (SELECT *, CASE WHEN after IS NULL THEN NULL
                     ELSE regexp_replace(regexp_replace(array_to_string(CASE WHEN stop IS NOT NULL AND stop > 0 THEN after[1:stop - 1] ELSE after END, chr(10)),
                                                        '<!--.*?-->', '', 'gs'), '^\s+|\s+$', '', 'g') END AS section FROM b),
p AS (SELECT *, CASE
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
END AS lv FROM t),
r AS (SELECT record_id, len(reviewers) AS reviewers,
             CASE impact_level WHEN 'low' THEN 1 WHEN 'medium' THEN 2 WHEN 'high' THEN 3 END AS required_reviewers,
             status, impact_level, section FROM p WHERE lv IS NULL),
v AS (SELECT record_id, lv AS violation FROM p WHERE lv IS NOT NULL
      UNION ALL SELECT record_id, 'too_few_reviewers' FROM r
      WHERE status NOT IN ('draft', 'abandoned') AND reviewers < required_reviewers
      UNION ALL SELECT record_id, 'no_rollback_plan' FROM r WHERE impact_level = 'high' AND coalesce(length(section) = 0, true))
SELECT record_id, list_sort(list_distinct(list(violation))) AS violations FROM v GROUP BY 1
