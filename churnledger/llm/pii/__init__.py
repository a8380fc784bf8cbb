"""Replace PII and secrets with realistic surrogates using built-in Spark functions."""
