"""Structured Streaming versions of the segment job and the landing audits."""
