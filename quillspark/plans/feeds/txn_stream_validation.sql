WITH t AS (SELECT DISTINCT ON (txn_id) * FROM card_txns),
r AS (SELECT txn_id, list_sort(list_distinct(list_filter([
        CASE WHEN txn_id IS NULL THEN 'required:txn_id' END,
        CASE WHEN customer_id IS NULL THEN 'required:customer_id' END,
        CASE WHEN txn_ts IS NULL THEN 'required:txn_ts' END,
        CASE WHEN amount_usd IS NULL THEN 'required:amount_usd' END,
        CASE WHEN merchant_category IS NULL THEN 'required:merchant_category' END,
        CASE WHEN device_type IS NULL THEN 'required:device_type' END,
        CASE WHEN checkout_seconds IS NULL THEN 'required:checkout_seconds' END,
        CASE WHEN amount_usd <= 0 THEN 'bounds:amount_usd' END,
        CASE WHEN checkout_seconds < 0 THEN 'bounds:checkout_seconds' END,
        CASE WHEN device_type NOT IN ('ios', 'android', 'web_desktop', 'web_mobile') THEN 'enum:device_type' END,
        CASE WHEN is_new_device NOT IN (0, 1) THEN 'enum:is_new_device' END,
        CASE WHEN billing_shipping_mismatch NOT IN (0, 1) THEN 'enum:billing_shipping_mismatch' END,
        CASE WHEN ip_billing_country_mismatch NOT IN (0, 1) THEN 'enum:ip_billing_country_mismatch' END,
        CASE WHEN is_fraud NOT IN (0, 1) THEN 'enum:is_fraud' END], lambda x: x IS NOT NULL))) AS reasons FROM t)
SELECT txn_id, reasons FROM r WHERE len(reasons) > 0
