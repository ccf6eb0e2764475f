"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface and one job of
``(spark, base)``, where ``base`` is a folder of ``<table>.parquet`` tables.
Nothing outside this package imports it.
"""
