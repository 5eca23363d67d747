"""Operators that prepare training data for language models.

They build on the rest of the library, which never imports them.
"""
