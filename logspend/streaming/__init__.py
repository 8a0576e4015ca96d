"""Structured Streaming jobs: intake, tiers, filter, audit export, dedupe, meter and archive."""
