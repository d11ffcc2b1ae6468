"""Structured Streaming jobs that keep feed landings and results current."""
