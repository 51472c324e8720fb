"""Algorithms on the sender-receiver message graph. Every iteration is materialized to shared storage.

Per-node and per-label aggregates are also materialized before being joined back: adaptive query execution (AQE)
splits a skewed join partition only if the other side is freshly shuffled, not if it comes directly from an
aggregation on the join key.
"""
