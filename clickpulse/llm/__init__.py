"""Operators that prepare training text: filters, deduplication, search,
redaction, source mixing and sequence packing.

Each module holds one operator over plain DataFrames; ``queries`` applies them
to the tables ``documents``, ``pages``, ``embeddings`` and ``labels``.
"""
