"""Spark jobs that build recommender training data and models from engagement logs."""

__version__ = "0.1.0"
