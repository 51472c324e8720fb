"""Batch jobs: each reads its sources, transforms them, and writes to a target in a way that is safe to retry."""
