"""Forecasting and clustering models trained on the feeds."""
