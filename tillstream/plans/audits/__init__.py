"""Data quality audits for missing, late, duplicate and inconsistent feed records."""
