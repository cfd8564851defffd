"""Structured Streaming jobs that incrementally update tables as pages and deliveries arrive."""
