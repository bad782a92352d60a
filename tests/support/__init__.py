"""Shared test utilities: row comparisons, small snapshots and pure-Python reference implementations of the jobs."""
