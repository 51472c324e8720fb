"""A/B test design, validation and analysis. User-level rows stay on the executors."""
