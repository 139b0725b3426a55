"""Structured Streaming jobs for incoming detections and predictions."""
