"""Trained models that complement the co-occurrence recommender or serve as alternatives to it."""
