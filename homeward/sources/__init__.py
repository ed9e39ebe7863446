"""Readers and writers for input tables, edge text files, route reports and versioned tables."""
