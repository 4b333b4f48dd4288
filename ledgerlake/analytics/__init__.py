"""Marts and models on top of the gold tables."""
