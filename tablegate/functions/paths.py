"""Object keys and the zone paths a file's cleanse run writes to.

A file ``bronce/<dataset>/.../<name>.csv`` in bucket B is cleansed into
``s3://B/silver/<dataset>/.../<stem>/`` (accepted rows) and
``s3://B/reject/<dataset>/.../<stem>/`` (rejected rows), where the stem is the
file name with every ``.csv`` removed and only the first ``bronce/`` of the
folder is swapped for the zone name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RAW_PREFIX = "bronce/orders/"
RAW_ZONE = "bronce/"
ACCEPTED_ZONE = "silver/"
REJECTED_ZONE = "reject/"
CSV_SUFFIX = ".csv"
CREATED = "ObjectCreated:"


def file_name(key: Column) -> Column:
    return F.substring_index(key, "/", -1)


def folder(key: Column) -> Column:
    """The key up to and including its last '/' (empty when there is none)."""
    return F.regexp_extract(key, r"^(.*/)", 1)


def stem(key: Column) -> Column:
    return F.replace(file_name(key), F.lit(CSV_SUFFIX), F.lit(""))


def swap_first(text: Column, old: str, new: str) -> Column:
    """Replace only the first occurrence of ``old``."""
    pos = F.locate(old, text)
    return F.when(pos == 0, text).otherwise(
        F.concat(F.substring(text, F.lit(1), pos - 1), F.lit(new),
                 text.substr(pos + F.lit(len(old)), F.length(text))))


def zone_path(bucket: Column, key: Column, zone: str) -> Column:
    return F.concat(F.lit("s3://"), bucket, F.lit("/"), swap_first(folder(key), RAW_ZONE, zone), stem(key), F.lit("/"))


def input_path(bucket: Column, key: Column) -> Column:
    return F.concat(F.lit("s3://"), bucket, F.lit("/"), key)


def decoded_key(key: Column) -> Column:
    """URL-decoded key ('+' is a space, %XX are UTF-8 bytes); a malformed escape keeps the key."""
    return F.coalesce(F.try_url_decode(key), key)


def starts_run(event_name: Column, key: Column, prefix: str = RAW_PREFIX) -> Column:
    """An object-created event for a key under ``prefix`` ending in '.csv' (case-sensitive)."""
    return (F.coalesce(event_name.startswith(CREATED), F.lit(False))
            & F.coalesce(key.startswith(prefix), F.lit(False))
            & F.coalesce(key.endswith(CSV_SUFFIX), F.lit(False)))


def proper_prefixes(path: Column) -> Column:
    """Array of the path's proper prefixes that end in '/', e.g. 's3://b/x/' for 's3://b/x/y/'."""
    parts = F.split(path, "/")
    n = F.size(parts)
    return F.filter(
        F.transform(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
                    lambda i: F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/"))),
        lambda p: F.length(p) < F.length(path))
