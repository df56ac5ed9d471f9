"""Readers and writers: landing files, lake tables, scratch space and relational databases."""
