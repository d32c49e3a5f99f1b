"""Structured Streaming jobs over landed responses, and keyed-table merges they use."""
