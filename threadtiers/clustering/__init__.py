"""Initialisation, fitting, summary statistics and evaluation for clusters of weighted points."""
