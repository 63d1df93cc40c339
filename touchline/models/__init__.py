"""Models trained on the stored tables: forecasts, recommendations and playing styles."""
