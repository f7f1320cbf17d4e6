"""Preparation of large text corpora: cleaning, deduplication, scans, encoding and packing."""
