"""Spark ML models, each with a fallback for insufficient training data."""
