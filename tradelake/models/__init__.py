"""Forecasting, scoring and segmentation models trained on the trade and job run tables."""
