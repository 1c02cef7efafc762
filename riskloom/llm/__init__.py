"""Text corpus preparation for language-model training: filtering, deduplication, mixing and archiving.

Each operator takes and returns DataFrames; `jobs` applies them to the tables in a data directory.
Nothing else in the library imports this package.
"""
