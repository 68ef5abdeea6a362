"""Structured Streaming jobs that keep live tables current between refreshes."""
