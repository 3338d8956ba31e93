"""Preparation of language-model training data: filters, deduplication,
decontamination, archives and tokenisation over tables of documents and web
pages."""
