"""Text corpus preprocessing for language model training.

- Cleaning: ``html_text``, ``reputation``, ``quality``, ``periodic_runs`` and ``language``.
- Deduplication and decontamination: ``jaccard``, ``minhash``, ``repeats`` and ``decontamination``.
- Training examples: ``fill_in_middle``, ``length_histogram``, ``packing`` and ``token_shards``.

Each operator takes a DataFrame with its documented input columns, usually ``doc_id`` and ``text``.
Operators that add columns overwrite existing columns of the same name and preserve the rest. Empty input
produces empty output. ``queries`` runs each operator on a directory of tables, and ``stages`` chains five
of them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
