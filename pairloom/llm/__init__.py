"""Operators for preparing text corpora for language-model training.

Each module holds one operator as DataFrame -> DataFrame functions, and a job of
``(spark, tables_dir)`` that applies it to the whole table it is meant for.
"""
