"""Structured Streaming jobs: continuous import, commit and monitoring."""
