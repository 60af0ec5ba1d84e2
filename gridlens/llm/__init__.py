"""Operators that clean, deduplicate, mix and pack text and vectors for training language models."""
