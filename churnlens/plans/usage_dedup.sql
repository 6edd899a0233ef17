-- Usage log with identical re-delivered copies removed.
SELECT DISTINCT usage_id, subscription_id, usage_date, feature_name, usage_count, usage_duration_secs,
       error_count, is_beta_feature, logged_at
FROM feature_usage
