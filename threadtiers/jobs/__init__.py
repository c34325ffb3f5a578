"""Batch jobs that chain operators to transform inputs and write the results."""
