"""Operators that prepare a text corpus for training language models. See ``README.md`` in this folder.

This package additionally requires ``tokenizers`` and ``xxhash``. The rest of the library does not depend on it.
"""
