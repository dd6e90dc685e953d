"""Operators that prepare text corpora for training language models.

Executors import this package, so ship it with ``--py-files`` or install it on
the cluster.  Nothing else in the library depends on it.
"""
