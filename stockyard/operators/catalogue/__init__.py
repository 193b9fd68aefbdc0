"""Cleaning, deduplication, validation and matching of supplier articles."""
