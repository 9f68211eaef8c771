"""JSON message values: rows to UTF-8 JSON bytes, keeping null fields; strict reading of one value."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

# Microsecond UTC timestamps in JSON ('yyyy-MM-dd HH:mm:ss.SSSSSS'); the default
# writer format would cut them to milliseconds.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def json_object(*cols) -> Column:
    """Compact JSON text of the given columns as one object, in the given order."""
    return F.to_json(F.struct(*cols), JSON_OPTIONS)


def json_bytes(*cols) -> Column:
    """UTF-8 bytes of :func:`json_object`; non-ASCII characters stay as characters."""
    return F.encode(json_object(*cols), "UTF-8")


#: What follows a text when it is read, to see that its value ends where the text does.
_END = uuid.uuid4().hex


def before_end_mark(text: Column) -> Column:
    """``text`` as the first of two list elements; the second is the end mark.

    JSON readers ignore what follows a complete value, and a text may close a list put
    around it. Only a text that is exactly one value leaves the mark in second place, which
    :func:`ends_in_mark` tells from the list read.
    """
    return F.concat(F.lit("["), text, F.lit(f',"{_END}"]'))


def ends_in_mark(size: Column, second: Column) -> Column:
    """Whether a list read from :func:`before_end_mark`, of ``size`` elements, held one sound value."""
    return F.coalesce((size == 2) & (second == _END), F.lit(False))
