"""Batch jobs that read stored input, chain operators and write the output."""
