"""Estimation, prediction and clustering models trained on page view counts."""
