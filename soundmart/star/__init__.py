"""Builders for the star schema's dimension and fact tables. They transform DataFrames and do not write output."""
