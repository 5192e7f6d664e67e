"""Structured Streaming forms of the request and claim jobs."""
