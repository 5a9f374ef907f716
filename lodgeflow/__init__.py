"""Spark jobs that split, load, merge and analyse nested rental-listing documents."""

__version__ = "0.1.0"
