"""Text corpus preparation for language model training: filtering, deduplication, sanitisation, mixing and packing.

Nothing else in the library imports this package.
"""
