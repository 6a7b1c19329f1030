"""Structured Streaming jobs over the play-count snapshot feed."""
