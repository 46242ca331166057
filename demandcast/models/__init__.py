"""Forecasting models, with their distributed training, scoring and storage."""
