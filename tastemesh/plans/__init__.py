"""Batch jobs that take paths, chain operators and publish their output safely."""
