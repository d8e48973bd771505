"""Data sources and sinks: message feeds, stored tables, Kafka and relational databases."""
