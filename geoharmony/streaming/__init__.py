"""Incremental processing of inputs that arrive as files over time."""
