"""Change data capture (CDC) streams: per-table routing, typed parsing and table mirroring."""
