"""Operators that prepare text for language-model training: chat formatting,
fingerprints, quality scoring, de-duplication, tokenizing, packing, vector
search and web archives.  Nothing else in the library imports this package."""
