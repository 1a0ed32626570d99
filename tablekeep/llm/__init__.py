"""Operators that prepare text for language-model training: quality rules,
deduplication, personal data, tokenization, packing, mixing and sharding."""
