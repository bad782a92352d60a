"""Models trained on listening and payment data: recommendations, churn, segments, forecasts and genres."""
