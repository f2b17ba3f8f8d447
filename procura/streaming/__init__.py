"""Structured Streaming jobs driven by landed uploads."""
