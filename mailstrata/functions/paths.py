"""Column expressions for ``/``-separated file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, left, length, substring_index


def file_name(path: Column | str) -> Column:
    """Return the base name: the part of the path after the last ``/``."""
    return substring_index(path, "/", -1)


def folder_of(path: Column | str) -> Column:
    """Return the parent folder, or an empty string if the path has no ``/``."""
    return left(path, length(path) - length(file_name(path)) - 1)


def is_direct_child(folder: str, ending: str, path: str = "file_path") -> Column:
    """Return true for files directly in ``folder``, not in a subfolder, with the case-sensitive suffix ``ending``."""
    return (
        col(path).startswith(f"{folder}/")
        & col(path).endswith(ending)
        & (folder_of(path) == folder)
    )
