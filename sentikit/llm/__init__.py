"""Operators that prepare text corpora and vectors for language-model training.

Each module holds one operator on DataFrames; ``queries`` applies them to a
folder of tables.  The rest of the library does not depend on this package.
"""
