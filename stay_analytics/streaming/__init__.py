"""Structured Streaming jobs and their keyed result tables."""
