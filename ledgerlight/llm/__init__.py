"""Text preparation for language-model training: extraction, filtering, deduplication, mixing and packing.

Each module implements one DataFrame operator; ``jobs`` applies them to the tables in a data directory.
The rest of the library does not depend on this package.
"""
