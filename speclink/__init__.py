"""Spark record linkage and reporting for laboratory test requests and results that share no join key."""

__version__ = "0.1.0"
