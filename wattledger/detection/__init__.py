"""Unsupervised anomaly detection for readings, with one isolation forest per building."""
