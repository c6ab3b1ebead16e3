"""Builders for small test inputs and simple, unoptimized reference implementations."""
