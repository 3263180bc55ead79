"""Structured Streaming jobs that apply the batch pipeline's rules to incoming files."""
