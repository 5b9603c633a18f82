WITH counts AS (SELECT strftime(acquired_at, '%Y-%m') AS cohort_month, acquisition_channel, count(*) AS customers
                FROM shoppers GROUP BY 1, 2),
grid AS (SELECT c.cohort_month, h.acquisition_channel
         FROM (SELECT DISTINCT cohort_month FROM counts) c, (SELECT DISTINCT acquisition_channel FROM counts) h),
filled AS (SELECT g.cohort_month, g.acquisition_channel, coalesce(c.customers, 0)::BIGINT AS customers
           FROM grid g LEFT JOIN counts c USING (cohort_month, acquisition_channel))
SELECT cohort_month, acquisition_channel, customers,
       round(customers / sum(customers) OVER (PARTITION BY cohort_month), 3) AS share
FROM filled
