SELECT loan_id, strftime(originated_at, '%Y-%m') AS origination_month,
       loan_amount_usd * (1 - down_payment_ratio) / num_installments AS installment_usd,
       CASE WHEN monthly_income_usd IS NOT NULL THEN
            loan_amount_usd * (1 - down_payment_ratio) / num_installments / greatest(monthly_income_usd, 1) END AS installment_to_income,
       CASE WHEN monthly_income_usd IS NOT NULL THEN loan_amount_usd / greatest(monthly_income_usd, 1) END AS loan_to_income,
       num_previous_loans / greatest(tenure_months_platform, 1) AS loans_per_tenure_month,
       CASE WHEN credit_bureau_score < 580 THEN 1 ELSE 0 END::BIGINT AS low_score_flag,
       CASE WHEN tenure_months_platform < 3 THEN 1 ELSE 0 END::BIGINT AS new_to_platform_flag
FROM loans
