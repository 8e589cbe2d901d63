"""Structured Streaming jobs that update tables as readings and uploads arrive.

Readings can arrive weeks late and must all be processed, so no job drops late data with a watermark.
"""
