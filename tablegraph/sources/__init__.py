"""Readers that turn landed inputs into tidy DataFrames (no writes here)."""
