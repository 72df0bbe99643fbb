"""Preparing text corpora for language-model training: filters, deduplication, scrubbing,
tokenization and sharding, each as a Spark job over a table of documents."""
