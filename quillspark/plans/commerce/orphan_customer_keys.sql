WITH s AS (SELECT DISTINCT customer_id FROM shoppers),
kids AS (SELECT 'card_txns' AS child_table, customer_id FROM card_txns
         UNION ALL SELECT 'purchases', customer_id FROM purchases
         UNION ALL SELECT 'loans', customer_id FROM loans),
per AS (SELECT child_table, customer_id, count(*) AS n FROM kids
        WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM s) GROUP BY 1, 2),
names AS (SELECT * FROM (VALUES ('card_txns'), ('purchases'), ('loans')) t(child_table))
SELECT n.child_table, count(p.customer_id)::BIGINT AS orphan_keys, coalesce(sum(p.n), 0)::BIGINT AS orphan_rows,
       coalesce(list_sort(list(p.customer_id) FILTER (WHERE p.customer_id IS NOT NULL))[1:5], []::BIGINT[]) AS smallest_orphans
FROM names n LEFT JOIN per p USING (child_table) GROUP BY 1
