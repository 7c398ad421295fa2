"""Exact Jaccard similarity join over the word shingles of documents.

``shingles`` builds the shingle sets, ``islands`` partitions them by prefix filtering, ``regions`` and
``metric_join`` find matching pairs using pivots and the triangle inequality, and ``groups`` is the public API.
"""
