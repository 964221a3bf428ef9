"""Column-level helpers. Every function returns a native Spark ``Column``."""
