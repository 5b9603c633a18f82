SELECT "column", data_type, null_rate, distinct_non_null FROM (
    SELECT 'customer_id' AS "column", 'bigint' AS data_type, round(avg((customer_id IS NULL)::INT), 4) AS null_rate, count(DISTINCT customer_id)::BIGINT AS distinct_non_null FROM shoppers
    UNION ALL SELECT 'acquired_at', 'timestamp_ntz', round(avg((acquired_at IS NULL)::INT), 4), count(DISTINCT acquired_at)::BIGINT FROM shoppers
    UNION ALL SELECT 'acquisition_channel', 'string', round(avg((acquisition_channel IS NULL)::INT), 4), count(DISTINCT acquisition_channel)::BIGINT FROM shoppers
    UNION ALL SELECT 'city', 'string', round(avg((city IS NULL)::INT), 4), count(DISTINCT city)::BIGINT FROM shoppers
    UNION ALL SELECT 'city_tier', 'string', round(avg((city_tier IS NULL)::INT), 4), count(DISTINCT city_tier)::BIGINT FROM shoppers
    UNION ALL SELECT 'employment_type', 'string', round(avg((employment_type IS NULL)::INT), 4), count(DISTINCT employment_type)::BIGINT FROM shoppers
    UNION ALL SELECT 'offer_sent', 'bigint', round(avg((offer_sent IS NULL)::INT), 4), count(DISTINCT offer_sent)::BIGINT FROM shoppers
    UNION ALL SELECT 'responded', 'bigint', round(avg((responded IS NULL)::INT), 4), count(DISTINCT responded)::BIGINT FROM shoppers)
