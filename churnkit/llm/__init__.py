"""Preparing text corpora for language-model training: filters, duplicates, packing, files."""
