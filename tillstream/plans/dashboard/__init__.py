"""Dashboard queries: headline metrics, hourly series, rankings, the sales map and sales search."""
