"""Operators for preparing text corpora: cleaning, scoring, deduplicating, mixing and packing."""
