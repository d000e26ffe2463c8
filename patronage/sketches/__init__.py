"""Approximate aggregations using fixed-size sketches, which avoid shuffling the underlying rows."""
