"""Text corpus preparation for language model training: extraction, filtering, deduplication, mixing and tokenization.

This subpackage uses the library's shared helpers; nothing else in the library depends on it.
"""
