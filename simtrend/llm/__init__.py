"""Preparation of text corpora for training language models: cleaning, de-duplication, scoring and packing.

Nothing else in the library depends on this subpackage.
"""
