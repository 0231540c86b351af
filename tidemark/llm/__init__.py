"""Preparing text corpora for language-model training, as Spark jobs.

Every operator takes and returns DataFrames; nothing else in the package
imports this subpackage.
"""
