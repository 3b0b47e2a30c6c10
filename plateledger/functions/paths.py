"""Column expressions over capture file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_name(path: str | Column) -> Column:
    """The part after the last '/' or backslash; the whole path if neither occurs.

    Two scans from the end (after the last '/', then after the last
    backslash of that): linear in the path length, where an end-anchored
    regular expression is quadratic.
    """
    return F.substring_index(F.substring_index(_col(path), "/", -1), "\\", -1)


def decoded(text: str | Column) -> Column:
    """Undoes percent encoding; a plus sign stays one."""
    return F.url_decode(F.replace(_col(text), F.lit("+"), F.lit("%2B")))


def path_of_uri(uri: str | Column) -> Column:
    """The path that a file's address stands for, without ``file:`` before a local one."""
    return F.regexp_replace(decoded(uri), "^file:(//)?", "")


def capture_stamp_text(path: str | Column) -> Column:
    """The first YYYYMMDD_HHMMSS run in the path, or '' when there is none."""
    return F.regexp_extract(_col(path), r"\d{8}_\d{6}", 0)


def stamp_to_time(stamp: str | Column) -> Column:
    """Wall-clock time of a YYYYMMDD_HHMMSS stamp; null when empty or invalid."""
    s = _col(stamp)

    def num(start: int, length: int) -> Column:
        return F.substring(s, start, length).try_cast("int")

    # A second of 60 would roll over into the next minute.
    second = F.when(num(14, 2) < 60, num(14, 2))
    return F.try_make_timestamp_ntz(num(1, 4), num(5, 2), num(7, 2), num(10, 2), num(12, 2), second)


def capture_time(path: str | Column) -> Column:
    """Wall-clock capture time from the first YYYYMMDD_HHMMSS stamp in the path.

    Null when there is no stamp or it is not a valid date and time. The value
    is built field by field as TIMESTAMP_NTZ, so it never depends on the
    session time zone and daylight-saving gaps do not move it. A stamped
    parent folder wins over the file name, since the first stamp is taken.
    """
    return stamp_to_time(capture_stamp_text(path))


def capture_stamp(ts: str | Column) -> Column:
    """Formats a capture time back to its YYYYMMDD_HHMMSS stamp."""
    return F.date_format(_col(ts), "yyyyMMdd_HHmmss")
