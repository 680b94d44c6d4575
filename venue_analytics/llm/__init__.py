"""Operators that prepare text for language-model training: cleaning, matching, mixing, encoding and search."""
