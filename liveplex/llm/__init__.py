"""Preparing text corpora for language-model training.

Each module is one operator on plain DataFrames: quality rules, near-duplicate
and repeated-passage removal, secret and licence scans, source mixing, sequence
packing, binary token files, packaged web archives and exact vector search.
``queries`` applies every operator to the tables of a folder.
"""
