"""Streaming jobs that keep the dimension tables up to date."""
