SELECT strftime(originated_at, '%Y-%m') AS origination_month, employment_type, count(*)::BIGINT AS loans,
       sum(delinquent_30dpd)::BIGINT AS delinquent, sum(delinquent_30dpd) / count(*) AS delinquency_rate
FROM loans GROUP BY 1, 2
