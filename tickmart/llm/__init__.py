"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface and one report function
``(spark, base_dir)`` that applies it to a whole table of a corpus folder.
"""
