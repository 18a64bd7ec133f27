"""Preparing text corpora for training language models: filters, deduplication, mixing, token files."""
