WITH tr AS (SELECT * FROM loans WHERE year(originated_at) = 2023),
med AS (SELECT quantile_cont(credit_bureau_score, 0.5) AS ms, quantile_cont(monthly_income_usd, 0.5) AS mi FROM tr),
f AS (SELECT coalesce(credit_bureau_score, ms) AS s, coalesce(monthly_income_usd, mi) AS i FROM tr, med),
q AS (SELECT quantile_cont(s, 0.25) AS s1, quantile_cont(s, 0.75) AS s3,
             quantile_cont(i, 0.25) AS i1, quantile_cont(i, 0.75) AS i3 FROM f)
SELECT loan_id,
       least(greatest(coalesce(credit_bureau_score, ms), s1 - 1.5 * (s3 - s1)), s3 + 1.5 * (s3 - s1)) AS credit_bureau_score,
       (credit_bureau_score IS NULL)::BIGINT AS credit_bureau_score_missing,
       least(greatest(coalesce(monthly_income_usd, mi), i1 - 1.5 * (i3 - i1)), i3 + 1.5 * (i3 - i1)) AS monthly_income_usd,
       (monthly_income_usd IS NULL)::BIGINT AS monthly_income_usd_missing,
       (employment_type = 'salaried')::BIGINT AS emp_salaried,
       (employment_type = 'self_employed')::BIGINT AS emp_self_employed,
       (employment_type = 'gig')::BIGINT AS emp_gig,
       (employment_type = 'student')::BIGINT AS emp_student,
       (employment_type = 'retired')::BIGINT AS emp_retired,
       (employment_type = 'unemployed')::BIGINT AS emp_unemployed
FROM loans, med, q
