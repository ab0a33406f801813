"""Preparation of text corpora for language-model training: deduplication, filtering, scoring,
extraction, mixing, sharding and packing, each as a Spark job over whole tables."""
