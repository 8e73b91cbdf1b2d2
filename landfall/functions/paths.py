"""Column expressions that name landed objects, and helpers that turn a name into a literal path.

Object URIs are joined exactly as given: no escaping, trimming or case change, so names with
spaces, brackets or accents keep them.  ``F.concat`` is used throughout because it yields NULL
when any part is NULL, where ``format_string`` would print the text ``null``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Hadoop's path globbing treats as patterns.
_GLOB_CHARS = re.compile(r"([\\*?\[\]{}])")


def _col(value: Column | str) -> Column:
    return value if isinstance(value, Column) else F.col(value)


def object_uri(bucket: Column | str, name: Column | str, scheme: str = "gs") -> Column:
    """``scheme://bucket/name``, joined as it is; NULL when bucket or name is NULL."""
    return F.concat(F.lit(f"{scheme}://"), _col(bucket), F.lit("/"), _col(name))


def landing_uri(bucket: Column | str, name: Column | str, root: str | None = None, scheme: str = "gs") -> Column:
    """URI of an object in a landing area.

    With ``root``, each bucket is a folder under that root (``root/bucket/name``), which is how a
    landing is mirrored on a shared file system; without it, ``scheme://bucket/name``.  Under a
    root, object names are data, not paths to follow: a bucket holding ``/`` or a name that is
    absolute or has a ``..`` part would leave the root, so it gives NULL (no object).
    """
    if root is None:
        return object_uri(bucket, name, scheme)
    bucket, name = _col(bucket), _col(name)
    escapes = bucket.contains("/") | bucket.isin(".", "..") | name.startswith("/") | name.rlike(r"(^|/)\.\.(/|$)")
    return F.when(~escapes, F.concat(F.lit(root.rstrip("/") + "/"), bucket, F.lit("/"), name))


def request_day(run_day: Column | str, requested_at: Column | str) -> Column:
    """The day a daily request asks for: ``run_day``, or the date of ``requested_at`` when NULL."""
    return F.coalesce(_col(run_day), F.to_date(_col(requested_at)))


def dated_file_name(day: Column | str, prefix: Column | str, suffix: Column | str) -> Column:
    """``prefix + day as yyyy-MM-dd + suffix``, joined as they are; NULL when a part is NULL."""
    return F.concat(_col(prefix), F.date_format(_col(day), "yyyy-MM-dd"), _col(suffix))


def dated_object_name(folder: Column | str, day: Column | str, prefix: Column | str, suffix: Column | str) -> Column:
    """``folder/prefix + yyyy-MM-dd + suffix``: the object a daily request expects."""
    return F.concat(_col(folder), F.lit("/"), dated_file_name(day, prefix, suffix))


def literal_path(uri: str) -> str:
    """Escape glob characters so that Spark's file reader takes ``uri`` as one literal file."""
    return _GLOB_CHARS.sub(r"\\\1", uri)
