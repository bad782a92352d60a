"""Approximate analytics using mergeable, bounded-size sketches."""
