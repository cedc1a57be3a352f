"""Preparation of text corpora for language-model training: quality and toxicity
scores, main-text extraction, near-duplicate and repeated-line removal, URL rules,
benchmark decontamination, pseudonyms for personal data and source mixing."""

import sys

from pyspark import cloudpickle

# Executors get the code of their tasks with the tasks, so they need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
