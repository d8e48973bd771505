"""Batch jobs: dashboard queries, analyses, audits, table maintenance and machine learning models."""
