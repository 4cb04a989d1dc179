"""Structured Streaming jobs that keep creator-day facts and funnel flags current."""
