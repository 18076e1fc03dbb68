"""Batch jobs that take input and output locations and return the data they write."""
