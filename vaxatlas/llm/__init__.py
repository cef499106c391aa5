"""Operators that prepare training text for language models.

Each module holds one operator with its own DataFrame interface;
``queries.py`` applies them to whole stored tables.  Nothing else in the
library depends on this subpackage.
"""
