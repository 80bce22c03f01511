"""Structured Streaming forms of the fleet-health and change-feed jobs."""
