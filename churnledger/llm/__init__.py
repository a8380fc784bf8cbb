"""Corpus preprocessing for language model training: filtering, de-identification, counting and packing.

The operators take a documents DataFrame with ``doc_id`` and ``text`` columns. See README.md in this directory.
Nothing else in the library depends on this package.
"""
