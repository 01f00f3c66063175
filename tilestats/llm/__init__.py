"""Operators that prepare a text corpus for training a language model.

=======================  =====================================================================
``quality``              scores document quality by ordinal regression
``toxicity``             scores toxicity without penalising mentions of identity groups
``language``             identifies the language by cross-parsing
``likelihood``           scores texts by context-tree weighting, with a unigram baseline
``jaccard``              finds near-duplicate documents by word shingle overlap
``repeats``              removes spans that already appear in an earlier document
``decontamination``      finds and removes documents that overlap with a benchmark
``embeddings``           links vectors with high cosine similarity using NN-descent
``bpe``                  encodes texts as token ids and decodes them
``alignment``            aligns the tokens of two tokenizers
``infilling``            rearranges texts for fill-in-the-middle training
``packing``              packs documents into fixed-length token sequences
``sharding``             assigns shards by jump consistent hashing
=======================  =====================================================================

Documents have a ``text`` column and, when compared or labelled, an integer ``doc_id``. Operators that add columns
overwrite those of the same name and preserve the rest. :mod:`tilestats.llm.queries` applies each to stored tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its dependencies installed, not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
