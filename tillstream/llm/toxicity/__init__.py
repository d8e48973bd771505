"""Compression-distance toxicity classifier: toxic text compresses better with a toxic dictionary than a non-toxic one."""
