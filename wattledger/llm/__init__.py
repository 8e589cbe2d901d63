"""Text preprocessing for language-model training: extraction, filtering, deduplication and tokenization.

Operators take and return DataFrames; ``queries`` applies each to the tables in an input directory.
Nothing else in the library depends on this subpackage.
"""
