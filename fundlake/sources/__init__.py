"""Readers of landed inputs, payload parsers and table sinks."""
