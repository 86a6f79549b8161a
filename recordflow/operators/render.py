"""Render rows as JSON documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_document(fields: Sequence[str | Column], pretty: bool = False) -> Column:
    """A JSON object of ``fields`` in order, NULLs written as ``null``.

    Dates render as ``yyyy-MM-dd``; non-ASCII text is written as is.  Compact by
    default; ``pretty`` indents the object over several lines.
    """
    options = {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"}
    if pretty:
        options["pretty"] = "true"
    cols = [F.col(f) if isinstance(f, str) else f for f in fields]
    return F.to_json(F.struct(*cols), options)
