"""The eight standard reports on listening, revenue and growth."""
