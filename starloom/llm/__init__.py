"""Operators for preparing text and vectors for language-model training.

Each module holds one operator on DataFrames with its own parameters; ``queries`` applies them to
whole tables. ``words``, ``exchange`` and ``components`` are shared building blocks: words and word
n-grams as numpy arrays, blocks of documents that trade packed arrays, and connected components.
"""
