"""Preparation of text corpora for language-model training: archives, deduplication,
decontamination, filters and tokenisation, each as a function from DataFrame to DataFrame."""

import sys

from pyspark import cloudpickle

# Tasks receive this package's code with each job, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
