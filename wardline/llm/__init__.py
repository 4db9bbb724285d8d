"""Preparation of text corpora for language-model training.

Operators over a table of documents: near-duplicate grouping, quality and
toxicity scoring, token files, sequence packing, WARC archives, removal of
benchmark passages and of repeated passages, secret scans, language
identification, phrase mining, and BPE encoding and decoding; and whitening of
a table of embeddings. Executors import this package, so it must be installed (or
on ``PYTHONPATH``) there as well.
"""
