"""Prediction-market trader analytics on Spark."""

__version__ = "0.1.0"
