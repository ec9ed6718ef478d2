"""Operators that turn a raw document collection into language-model training data.

Each module holds one operator with its own general interface; ``queries``
applies them to the ``documents`` and ``pages`` tables.  Nothing else in the
library imports this subpackage.
"""
