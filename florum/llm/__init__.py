"""Operators that prepare text corpora for training language models.

Each module holds one operator and the job that applies it to a folder of tables:

- ``token_store``       token ids in binary shards with keyed access
- ``near_duplicates``   near-duplicate documents from bottom-k sketches, verified exactly
- ``fingerprints``      order-independent document fingerprints that can be updated
- ``page_text``         main text of web pages by template deduction
- ``toxicity``          a recurrent network that scores windows of text
- ``packing``           best-fit packing of documents into training sequences
- ``secrets``           secrets found by one combined automaton
- ``line_dedup``        repeated lines, returned as bitmaps
- ``token_counts``      word-piece counts by a longest-match automaton
- ``decontamination``   benchmark passages found by greedy string tiling
- ``prefix_trie``       trie of conversation prefixes, built by recursive halving
- ``merkle_manifest``   one digest for a dataset and a proof for each of its rows
- ``ngram_join``        documents joined on overlapping n-grams by their count vectors
"""

import sys

from pyspark import cloudpickle

# Functions and classes of this package travel to the executors with each job, so the
# package itself needs to be installed only where the job is started.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
