"""Operators that turn a raw text corpus into training data.

Each module implements one DataFrame operator, and ``jobs`` applies them to a directory of corpus tables. The rest of
the library does not depend on this package.
"""

from windowaudit.session import register_pickle_by_value

register_pickle_by_value(__name__)
