"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator with its own parameters; ``jobs`` applies them to a
folder of tables. Nothing else in the library imports this subpackage.
"""
