SELECT * EXCLUDE (arrived_at) FROM line_facts
