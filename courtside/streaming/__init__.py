"""Structured Streaming jobs over the growing response log and player lines."""
