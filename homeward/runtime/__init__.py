"""Utilities for running jobs safely on a cluster: shared storage, hot-key splitting and row numbering."""
