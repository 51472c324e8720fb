"""Generic join, ranking and as-of matching utilities that stay parallel under key skew."""
