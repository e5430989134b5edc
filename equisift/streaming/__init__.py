"""Structured Streaming jobs that keep tables up to date between monthly runs."""
