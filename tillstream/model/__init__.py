"""The shop's business rules and table schemas, shared by streaming and batch jobs."""
