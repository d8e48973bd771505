"""Jobs that turn raw JSON history into typed tables and profiles."""
