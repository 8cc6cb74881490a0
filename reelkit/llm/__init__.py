"""Preparing text for language-model training: cleaning, scoring, deduplicating, mixing and
encoding documents, and searching their embeddings."""
