"""Text corpus preparation for model training: filtering, deduplication, mixing and packing.

Nothing else in the library depends on this package.
"""
