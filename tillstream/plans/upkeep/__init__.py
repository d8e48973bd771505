"""Backfills, repairs and exports of stored tables."""
