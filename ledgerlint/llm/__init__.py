"""Operators for preparing language-model training data: filtering, deduplication, mixing, tokens.

Nothing else in the library imports this subpackage.
"""
