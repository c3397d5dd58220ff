"""Structured Streaming pipelines: alert monitors and the pairing monitor."""
