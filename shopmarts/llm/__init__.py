"""Operators for preparing language-model training data.

Near-duplicate removal, main-text extraction, vector search, token files, repeated-text
removal, source mixing, sequence packing, language identification and secret detection.
Nothing outside this package imports it.
"""
