"""Corpus preparation for language-model training: filtering, deduplication, redaction, tokenisation.

Nothing else in the library depends on this subpackage.
"""
