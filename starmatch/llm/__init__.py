"""Operators that prepare a text corpus for training language models. Nothing else in the library imports them.

==================== ==================================================================================
``decontamination``  Finds benchmark passages with an Aho-Corasick automaton
``toxicity``         Normalizes leetspeak, spacing and repetition, then scores the normalized text
``near_duplicates``  Clusters near-duplicates with ProbMinHash, LSH banding and exact verification
``licenses``         Finds license texts and notices by winnowing and banded alignment
``secrets``          Detects credentials and separates widely copied examples from single-owner secrets
``main_text``        Extracts articles from HTML using per-host wrapper induction
``byte_bpe``         Encodes and decodes byte-level BPE with higher-order functions
``token_counts``     Counts tokens using a cache keyed by digest
``line_rules``       Removes per-host boilerplate lines and rejects documents with too little text left
``quality``          Scores quality with two co-trained classifiers
``warc``             Converts pages to WARC records, and reads and writes WARC files
``web_archive``      Stores WARC records with deduplicated payloads and reconstructs them
``hard_negatives``   Mines training triplets from embeddings using sorted lists per anchor cluster
``whitening``        Whitens embeddings with blockwise QR and a bidiagonal solver
==================== ==================================================================================

Documents are rows with a BIGINT ``doc_id`` and a ``text`` column. Unless an operator documents otherwise:

- it returns one row per input row, including duplicates, so empty input gives empty output;
- it appends its columns to the input columns, replacing any input column with the same name;
- null text is treated as empty, text is never truncated, and ids may be null or duplicated.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
