"""Text preprocessing for language model training: archives, filters, deduplication, token files and packing.

Nothing else in the library depends on this package. See `documents` for the conventions shared by all its operators.
"""
