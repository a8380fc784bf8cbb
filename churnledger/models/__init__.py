"""Risk models: feature encoding, training with MLlib, scoring and experiments."""
