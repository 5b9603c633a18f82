WITH l AS (SELECT year(originated_at) = 2023 AS ref, * FROM loans WHERE year(originated_at) IN (2023, 2024)),
r AS (
    SELECT 'loan_id' AS "column", round(avg((loan_id IS NULL)::DOUBLE) FILTER (WHERE ref), 4) AS a, round(avg((loan_id IS NULL)::DOUBLE) FILTER (WHERE NOT ref), 4) AS b FROM l
    UNION ALL SELECT 'customer_id', round(avg((customer_id IS NULL)::DOUBLE) FILTER (WHERE ref), 4), round(avg((customer_id IS NULL)::DOUBLE) FILTER (WHERE NOT ref), 4) FROM l
    UNION ALL SELECT 'originated_at', round(avg((originated_at IS NULL)::DOUBLE) FILTER (WHERE ref), 4), round(avg((originated_at IS NULL)::DOUBLE) FILTER (WHERE NOT ref), 4) FROM l
    UNION ALL SELECT 'loan_amount_usd', round(avg((loan_amount_usd IS NULL)::DOUBLE) FILTER (WHERE ref), 4), round(avg((loan_amount_usd IS NULL)::DOUBLE) FILTER (WHERE NOT ref), 4) FROM l
    UNION ALL SELECT 'down_payment_ratio', round(avg((down_payment_ratio IS NULL)::DOUBLE) FILTER (WHERE ref), 4), round(avg((down_payment_ratio IS NULL)::DOUBLE) FILTER (WHERE NOT ref), 4) FROM l
    UNION ALL SELECT 'num_installments', round(avg((num_installments IS NULL)::DOUBLE) FILTER (WHERE ref), 4), round(avg((num_installments IS NULL)::DOUBLE) FILTER (WHERE NOT ref), 4) FROM l
    UNION ALL SELECT 'monthly_income_usd', round(avg((monthly_income_usd IS NULL)::DOUBLE) FILTER (WHERE ref), 4), round(avg((monthly_income_usd IS NULL)::DOUBLE) FILTER (WHERE NOT ref), 4) FROM l
    UNION ALL SELECT 'credit_bureau_score', round(avg((credit_bureau_score IS NULL)::DOUBLE) FILTER (WHERE ref), 4), round(avg((credit_bureau_score IS NULL)::DOUBLE) FILTER (WHERE NOT ref), 4) FROM l
    UNION ALL SELECT 'age', round(avg((age IS NULL)::DOUBLE) FILTER (WHERE ref), 4), round(avg((age IS NULL)::DOUBLE) FILTER (WHERE NOT ref), 4) FROM l
    UNION ALL SELECT 'tenure_months_platform', round(avg((tenure_months_platform IS NULL)::DOUBLE) FILTER (WHERE ref), 4), round(avg((tenure_months_platform IS NULL)::DOUBLE) FILTER (WHERE NOT ref), 4) FROM l
    UNION ALL SELECT 'num_previous_loans', round(avg((num_previous_loans IS NULL)::DOUBLE) FILTER (WHERE ref), 4), round(avg((num_previous_loans IS NULL)::DOUBLE) FILTER (WHERE NOT ref), 4) FROM l
    UNION ALL SELECT 'num_active_loans_elsewhere', round(avg((num_active_loans_elsewhere IS NULL)::DOUBLE) FILTER (WHERE ref), 4), round(avg((num_active_loans_elsewhere IS NULL)::DOUBLE) FILTER (WHERE NOT ref), 4) FROM l
    UNION ALL SELECT 'avg_prior_repayment_delay_days', round(avg((avg_prior_repayment_delay_days IS NULL)::DOUBLE) FILTER (WHERE ref), 4), round(avg((avg_prior_repayment_delay_days IS NULL)::DOUBLE) FILTER (WHERE NOT ref), 4) FROM l
    UNION ALL SELECT 'merchant_category', round(avg((merchant_category IS NULL)::DOUBLE) FILTER (WHERE ref), 4), round(avg((merchant_category IS NULL)::DOUBLE) FILTER (WHERE NOT ref), 4) FROM l
    UNION ALL SELECT 'city_tier', round(avg((city_tier IS NULL)::DOUBLE) FILTER (WHERE ref), 4), round(avg((city_tier IS NULL)::DOUBLE) FILTER (WHERE NOT ref), 4) FROM l
    UNION ALL SELECT 'demographic_group', round(avg((demographic_group IS NULL)::DOUBLE) FILTER (WHERE ref), 4), round(avg((demographic_group IS NULL)::DOUBLE) FILTER (WHERE NOT ref), 4) FROM l
    UNION ALL SELECT 'employment_type', round(avg((employment_type IS NULL)::DOUBLE) FILTER (WHERE ref), 4), round(avg((employment_type IS NULL)::DOUBLE) FILTER (WHERE NOT ref), 4) FROM l
    UNION ALL SELECT 'device_type', round(avg((device_type IS NULL)::DOUBLE) FILTER (WHERE ref), 4), round(avg((device_type IS NULL)::DOUBLE) FILTER (WHERE NOT ref), 4) FROM l
    UNION ALL SELECT 'acquisition_channel', round(avg((acquisition_channel IS NULL)::DOUBLE) FILTER (WHERE ref), 4), round(avg((acquisition_channel IS NULL)::DOUBLE) FILTER (WHERE NOT ref), 4) FROM l
    UNION ALL SELECT 'delinquent_30dpd', round(avg((delinquent_30dpd IS NULL)::DOUBLE) FILTER (WHERE ref), 4), round(avg((delinquent_30dpd IS NULL)::DOUBLE) FILTER (WHERE NOT ref), 4) FROM l
    UNION ALL SELECT 'time_to_30dpd_days', round(avg((time_to_30dpd_days IS NULL)::DOUBLE) FILTER (WHERE ref), 4), round(avg((time_to_30dpd_days IS NULL)::DOUBLE) FILTER (WHERE NOT ref), 4) FROM l
    UNION ALL SELECT 'event_observed', round(avg((event_observed IS NULL)::DOUBLE) FILTER (WHERE ref), 4), round(avg((event_observed IS NULL)::DOUBLE) FILTER (WHERE NOT ref), 4) FROM l)
SELECT "column", a AS reference_null_rate, b AS monitored_null_rate, b - a AS change FROM r
