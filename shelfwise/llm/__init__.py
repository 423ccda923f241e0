"""Preparing text corpora for language-model training: quality rules, URL
filters, toxicity, deduplication, decontamination, mixing and sharding."""
