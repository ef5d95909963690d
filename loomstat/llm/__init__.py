"""Preparation of language-model training text: filtering, deduplication, mixing, tokens and shards."""
