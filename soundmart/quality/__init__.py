"""Parse raw CSV records into typed rows, and validate values, keys and foreign keys before a load."""
