"""Models trained on the event logs: monitoring baselines, user behaviour and recommendations."""
