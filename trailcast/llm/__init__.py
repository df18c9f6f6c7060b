"""Preparing text corpora for model training: filters, deduplication, mixing, tokens.

Every operator takes and returns DataFrames.  ``queries`` holds the jobs that
apply them to the stored tables.  Nothing outside this subpackage imports it.
"""
