"""Prepare text corpora for language-model training: filtering, deduplication, tokenization, packing and sharding.

The rest of the library does not depend on this package. ``README.md`` in this folder gives an overview.
"""
