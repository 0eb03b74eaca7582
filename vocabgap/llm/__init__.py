"""Preparing text corpora for language-model training: filtering, deduplication, mixing, packing and sharding.

Each operator is a module with a general interface over DataFrames; ``jobs``
applies them to the ``documents`` and ``pages`` tables.
"""
