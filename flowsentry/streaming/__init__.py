"""Structured Streaming jobs that incrementally update tables as flows, scores and labels arrive."""
