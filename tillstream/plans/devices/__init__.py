"""Device-level analyses of app start events."""
