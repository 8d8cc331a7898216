"""Preparing text corpora for language-model training: filters, scans,
de-duplication, decontamination and tokenization of a table of documents."""
