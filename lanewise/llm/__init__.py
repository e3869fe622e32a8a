"""Preparing text corpora and embeddings for language-model training, as Spark jobs.

Each module holds one operator with its own general interface, and a job of
``(spark, tables_dir)`` that applies it to a stored corpus.  Nothing else in
the library imports this subpackage.
"""
