"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its general interface, and a thin query
``name(spark, data_dir)`` that applies it to a whole table of a data folder.
Nothing outside this subpackage imports it.
"""
