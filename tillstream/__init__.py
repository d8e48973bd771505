"""A real-time retail data warehouse on Spark that computes sales metrics from app logs and CDC feeds."""

__version__ = "0.1.0"
