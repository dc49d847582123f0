"""Structured Streaming jobs that keep output tables up to date and recover after restarts."""
