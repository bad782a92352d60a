"""Analytics beyond the standard reports: revenue, subscribers, audience, catalogue and the fan network."""
