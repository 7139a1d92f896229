"""Operators for preparing text corpora: cleaning, deduplication, scoring and
tokenisation.  Nothing else in the library imports this package."""
