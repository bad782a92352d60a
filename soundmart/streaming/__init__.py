"""Structured Streaming jobs that keep tables up to date as plays, payments and calls arrive.

Each job takes streaming DataFrames and a table store, and returns a writer on which the caller sets a trigger. Results
do not depend on micro-batch boundaries, and a restart neither loses nor duplicates data.
"""
