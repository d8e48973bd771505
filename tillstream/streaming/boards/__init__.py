"""Real-time dashboards: materialized aggregates updated by every micro-batch."""
