"""Operators for preparing language-model training data: text filters, near-duplicate joins, tokenization, packing and scoring."""
