"""Operators that prepare text corpora for language-model training.

Every module holds one operator and works on any DataFrame with the columns it
names; ``jobs`` applies them to the ``documents``, ``pages`` and ``embeddings``
tables of a folder.  The rest of the library does not depend on this package.
"""
