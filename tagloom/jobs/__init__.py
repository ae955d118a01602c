"""Batch job entry points. Each job reads its input, then writes and returns its result."""
