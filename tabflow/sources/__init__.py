"""Readers and writers for CSV datasets, versioned tables and the run store."""
