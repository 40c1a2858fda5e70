"""Structured Streaming jobs: the four services, their combined pipeline and the live tables."""
