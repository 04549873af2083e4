"""Preparation of text corpora for language-model training: search, filtering, de-duplication,
decontamination, secret scanning, formatting, archiving, sharding and packing."""
