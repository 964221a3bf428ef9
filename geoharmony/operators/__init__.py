"""DataFrame-level operators shared by the pipelines."""
