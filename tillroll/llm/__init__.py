"""Operators for preparing text corpora: filtering, deduplication, tokenizing and scoring."""
