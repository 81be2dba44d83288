"""Preparation of text corpora for model training: filtering, deduplication,
decontamination, extraction, packing and sharding of large document tables."""
