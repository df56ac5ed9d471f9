"""Batch jobs that apply operators to lake tables. Every job is safe to rerun after a failure."""
