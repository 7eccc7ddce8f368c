"""Structured Streaming jobs of the emporium library."""
