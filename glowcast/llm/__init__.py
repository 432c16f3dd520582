"""Corpus preparation for language-model training data.

One module per job: quality rules, near-duplicate joins, repeated-passage
removal, source mixing, sequence packing, tokenized output, language-model
scoring, a quality classifier, exact vector search and web archives. The rest
of the library does not depend on this subpackage.
"""
