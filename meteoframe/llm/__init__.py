"""Preparation of text corpora for language-model training.

Each module holds one operator with a general interface and a job of the form
``job(spark, source_dir) -> DataFrame`` that applies it to the landed
``documents`` or ``pages`` table.
"""
