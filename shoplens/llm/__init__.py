"""Operators that prepare and check text collections for training language models."""
