-- Seed profile rows with at least one issue, codes in fixed order.
WITH u AS (
  SELECT 'user' AS source, user_id AS id, list_filter([
    CASE WHEN home_country IS NULL THEN 'NULL_COUNTRY' END,
    CASE WHEN home_country IS NOT NULL AND NOT regexp_full_match(home_country, '[A-Z]{2}') THEN 'BAD_COUNTRY' END,
    CASE WHEN avg_amount IS NULL THEN 'NULL_AVG' END,
    CASE WHEN std_amount IS NULL OR std_amount <= 0 THEN 'BAD_STD' END,
    CASE WHEN normal_devices IS NULL OR len(list_filter(normal_devices, lambda x: x IS NOT NULL)) = 0 THEN 'NO_DEVICES' END,
    CASE WHEN risk_score IS NULL THEN 'NULL_RISK' END,
    CASE WHEN risk_score IS NOT NULL AND (isnan(risk_score) OR risk_score < 0 OR risk_score > 1) THEN 'BAD_RISK' END
  ], lambda x: x IS NOT NULL) AS issues FROM user_profiles),
m AS (
  SELECT 'merchant' AS source, merchant_id AS id, list_filter([
    CASE WHEN avg_amount IS NULL THEN 'NULL_AVG' END,
    CASE WHEN txn_count IS NULL THEN 'NULL_COUNT' END,
    CASE WHEN category IS NULL THEN 'NULL_CATEGORY' END,
    CASE WHEN category IS NOT NULL AND NOT regexp_full_match(category, '[A-Z_]+') THEN 'BAD_CATEGORY' END,
    CASE WHEN risk_score IS NULL THEN 'NULL_RISK' END,
    CASE WHEN risk_score IS NOT NULL AND (isnan(risk_score) OR risk_score < 0 OR risk_score > 1) THEN 'BAD_RISK' END
  ], lambda x: x IS NOT NULL) AS issues FROM merchant_profiles)
SELECT * FROM u WHERE len(issues) > 0
UNION ALL
SELECT * FROM m WHERE len(issues) > 0
