"""Operators that turn a raw text corpus into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text`` column. Operators select only the columns
they need, so extra columns never collide with internal ones. Null text is treated as an empty string.
"""

from airledger.workspace import register_module_by_value

register_module_by_value(__name__)
