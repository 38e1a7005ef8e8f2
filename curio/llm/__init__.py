"""Preparation of text corpora for language-model training: tokenising, packing,
chat transcripts, vector search, near-duplicates, web archives, personal data,
quality rules, token counts and language identification."""
