"""Trainable models: tag vectors, the category embedder, and the interaction and rating models."""
