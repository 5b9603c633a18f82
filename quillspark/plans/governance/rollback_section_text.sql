WITH s AS (SELECT *, string_split_regex(body, '\r?\n') AS lines FROM decision_records),
h AS (SELECT *, list_position(list_transform(lines, lambda x: lower(regexp_replace(x, '^\s+|\s+$', '', 'g')) = '## rollback plan'), true) AS hit FROM s),
a AS (SELECT *, CASE WHEN hit IS NOT NULL AND hit > 0 THEN lines[hit + 1:] END AS after FROM h),
b AS (SELECT *, list_position(list_transform(after, lambda x: starts_with(x, '## ')), true) AS stop FROM a),
t AS (SELECT *, CASE WHEN after IS NULL THEN NULL
                     ELSE regexp_replace(regexp_replace(array_to_string(CASE WHEN stop IS NOT NULL AND stop > 0 THEN after[1:stop - 1] ELSE after END, chr(10)),
                                                        '<!--.*?-->', '', 'gs'), '^\s+|\s+$', '', 'g') END AS section FROM b)
SELECT record_id, section, coalesce(length(section) > 0, false) AS has_content FROM t
