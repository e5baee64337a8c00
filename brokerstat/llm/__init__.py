"""Preparing a text corpus for language-model training: cleaning, de-duplication, scoring,
mixing and packing of the ``documents`` table, and revisit resolution for web archives."""
