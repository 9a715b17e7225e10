"""Structured Streaming jobs: watermarked window profiles, sinks and restarts."""
