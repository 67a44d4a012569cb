"""Prepare text corpora for model training: filtering, deduplication, mixing, packing, sharding.

Nothing else in the library depends on this package.
"""
