"""Detection of benchmark items in a corpus, including variants with different numbers, names and units."""
