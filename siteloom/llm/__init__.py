"""Text preprocessing for language model training: from crawled pages to filtered, mixed and packed token sequences.

Operators take DataFrames, and ``jobs`` applies them to the input tables. An operator that adds columns overwrites
existing columns of the same name and preserves all others. Nothing outside this package depends on it.
"""
