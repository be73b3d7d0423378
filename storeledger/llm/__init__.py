"""Preparation of text corpora for training: filters, deduplication, packing and sharding."""
