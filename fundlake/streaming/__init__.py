"""Structured Streaming jobs over landed payloads and the tables they feed."""
