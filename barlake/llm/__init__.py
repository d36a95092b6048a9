"""Preparation of text corpora for training: quality rules, token counts,
encoding, near-duplicate and repeated-passage search, secret scans, URL
filters, language identification, exact vector search and source mixing."""
