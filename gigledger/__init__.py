"""Spark jobs that clean, validate and analyse scraped festival listings as an event table."""

__version__ = "0.1.0"
