"""Operators that prepare a text corpus for training language models. Nothing else in the library imports them.

Unless otherwise documented, a word is a sequence of characters other than space, tab, line feed, vertical tab,
form feed and carriage return, and texts are processed without truncation.
"""
