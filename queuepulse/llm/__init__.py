"""Preparing text corpora for language-model training.

Each module holds one operation on tables of documents, pages or vectors, from
filtering and deduplication to mixing, sharding and token files.
:mod:`queuepulse.llm.jobs` applies them to a folder of Parquet tables.
Operators take DataFrames, name the columns they read and ignore all others.
"""
