"""Models trained on orders: segmentation, scoring, recommendations and forecasting."""
