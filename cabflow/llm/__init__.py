"""Operators that clean, score and encode text corpora."""
