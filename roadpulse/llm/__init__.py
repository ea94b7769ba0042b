"""Preparation of text corpora for training: extraction, filters, deduplication, packing, output.

The subpackage stands alone: nothing else in the library imports it.
"""
