"""Row-wise column expressions for both batch and streaming DataFrames."""
