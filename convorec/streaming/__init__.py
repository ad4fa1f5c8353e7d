"""Structured Streaming jobs over the inbound message table."""
