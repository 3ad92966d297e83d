"""Readers and writers for the sales feed, the store list and the indicators."""
