"""Operators that prepare a text corpus for training language models.

Each module holds one operator over a table of documents and, as
``<name>_job(spark, root)``, the report that applies it to the ``documents``
table under ``root``. Columns that an operator adds replace input columns of
the same name; all other columns pass through unchanged.
"""
