SELECT (SELECT count(*) FROM subscribers)::BIGINT AS spine_rows, (SELECT count(*) FROM usage_events)::BIGINT AS event_rows,
       (SELECT count(DISTINCT customer_id) FROM usage_events)::BIGINT AS distinct_event_keys,
       (SELECT count(DISTINCT customer_id) FROM usage_events WHERE customer_id IN (SELECT customer_id FROM subscribers))
           / (SELECT count(*) FROM subscribers) AS coverage,
       (SELECT count(*) FROM usage_events e JOIN subscribers s USING (customer_id) WHERE e.event_date > s.decision_date)::BIGINT
           AS events_after_cutoff
