"""Structured Streaming versions of the receipt de-duplication and member profile."""
