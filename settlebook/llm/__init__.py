"""Corpus preprocessing for language model training: filtering, deduplication and tokenization.

Nothing else in the library depends on this package.
"""

from settlebook.session import register_pickle_by_value

register_pickle_by_value(__name__)
