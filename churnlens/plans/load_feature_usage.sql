-- Typed feature usage log, every row kept.
SELECT usage_id, subscription_id, usage_date, feature_name, usage_count, usage_duration_secs,
       error_count, is_beta_feature, logged_at
FROM feature_usage
