"""Column expressions on reading-file URIs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def site_id_from_path(path: str | Column) -> Column:
    """Site id named by a reading file: the last ``/`` segment up to its first dot.

    Nothing is decoded, trimmed or case-folded, so ``.../S%201.csv`` gives
    ``S%201`` and ``NMIQ999000.p003c01.csv`` gives ``NMIQ999000``.
    """
    p = F.col(path) if isinstance(path, str) else path
    return F.substring_index(F.substring_index(p, "/", -1), ".", 1)


def base_name(path: str | Column) -> Column:
    """The last ``/`` segment of a path (the whole text if there is none)."""
    p = F.col(path) if isinstance(path, str) else path
    return F.substring_index(p, "/", -1)


def is_versioned_file(path: str | Column) -> Column:
    """True when the file name carries a version tag such as ``.v2.``."""
    return base_name(path).rlike(r"\.v[0-9]+\.")
