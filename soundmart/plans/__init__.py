"""Batch jobs that write tables: ingestion, star schema loads, merges, exports and reports. All are safe to rerun."""
