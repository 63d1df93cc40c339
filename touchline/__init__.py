"""Spark jobs that build combined fantasy draft league standings from API responses."""

__version__ = "0.1.0"
