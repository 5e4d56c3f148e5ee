"""Structured Streaming jobs that keep outputs current as new rows land in the input folders."""
