"""Idempotent batch jobs that combine sources, operators and sinks."""
