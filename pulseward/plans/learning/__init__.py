"""Estimation and machine learning jobs: sketches, baselines, forecasts and fault detection."""
