"""Structured Streaming jobs: landing pages, current state, daily statistics and alerts."""
