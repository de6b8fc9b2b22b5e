"""Structured Streaming jobs: sale rows and graph lines consumed as streams."""
