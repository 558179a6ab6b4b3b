"""Structured Streaming jobs that keep checks and child tables current as rows arrive."""
