"""Structured Streaming jobs: the bar pipeline and its run counters."""
