"""Substring deduplication: removes long passages found in an earlier document using a partitioned suffix tree."""
