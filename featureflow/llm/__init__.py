"""Operators that prepare text corpora for language-model training.

Each module holds one operator as DataFrame-to-DataFrame functions, and a ``*_job`` function of
``(spark, table_dir)`` that applies it to a whole table. Nothing else in the library imports
this package.
"""
