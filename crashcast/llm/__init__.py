"""Operators that turn raw documents into training data for language models.

They cover quality, toxicity and licence filtering; exact, fuzzy and substring deduplication; language model
scoring; tokenization; and sequence packing. Nothing else in the library depends on this subpackage.
"""
