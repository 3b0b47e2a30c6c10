"""Structured Streaming jobs: capture files and saved pages processed as they arrive."""
