"""Recommender pipeline steps, implemented as DataFrame transformations."""
