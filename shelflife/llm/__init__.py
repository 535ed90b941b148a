"""Operators that turn a text corpus into training data for language models.

Each module implements one operator as DataFrame functions; ``queries`` runs them on a folder of Parquet tables. They
depend on the library's shared helpers, but nothing else in the library depends on them.

Operators read only the columns named in their arguments. Those that add columns preserve all input columns, except
that an output column replaces an input column of the same name. Filters return the input columns unchanged.
"""
