"""DataFrame transformations and model fitting, independent of storage paths."""
