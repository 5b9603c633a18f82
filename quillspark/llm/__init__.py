"""Operators that prepare large text corpora for language-model training.

Each module holds one operator with a general DataFrame interface and the job
that applies it to a whole table. Nothing else in ``quillspark`` imports this
subpackage.
"""
