"""Starmatch: similar businesses, rating predictions and recommendations from star ratings, on Spark."""

__version__ = "0.1.0"
