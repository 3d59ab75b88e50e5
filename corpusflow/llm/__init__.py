"""Operators that prepare a text corpus for training language models.

All operators follow the same conventions. Each input row is a separate document, even if its ID is
null or duplicated. Null text is treated as an empty string. Unused input columns are passed
through, unless an output column with the same name overwrites them.
"""
