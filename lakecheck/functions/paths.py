"""Object-store path expressions: location parsing and partition names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Locations the lake uses: s3a://bucket/prefix or s3://bucket/prefix.
LOCATION_PATTERN = r"^s3a?://([^/]*)(.*)$"


def location_bucket(location: Column) -> Column:
    """Bucket of an s3a:// or s3:// location; NULL for any other text."""
    return F.when(location.rlike(LOCATION_PATTERN),
                  F.regexp_extract(location, LOCATION_PATTERN, 1))


def location_prefix(location: Column) -> Column:
    """Key prefix of a location, without leading and trailing '/'."""
    rest = F.regexp_extract(location, LOCATION_PATTERN, 2)
    return F.when(location.rlike(LOCATION_PATTERN), F.btrim(rest, F.lit("/")))


def prefix_depth(prefix: Column) -> Column:
    """Number of '/'-separated segments of a prefix ('' counts as one)."""
    return F.size(F.split(prefix, "/", -1))


def prefix_at(key: Column, depth: int) -> Column:
    """The first ``depth`` segments of a key, or NULL when no segment follows them."""
    return F.nullif(F.substring_index(key, "/", depth), key)


def folder_of(key: Column) -> Column:
    """The folder that a key lies in, without a last '/'; NULL for keys outside any folder."""
    return F.when(key.contains("/"), F.substring(key, F.lit(1), F.length(key) - F.length(F.substring_index(key, "/", -1)) - 1))


def key_segments(key: Column) -> Column:
    return F.split(key, "/", -1)


def candidate_prefixes(segments: Column, depths: list[int]) -> Column:
    """Prefixes of a key at the given depths that leave at least one segment.

    A key belongs to a location of depth d exactly when its first d segments,
    joined by '/', equal the location prefix and more segments follow. That is
    the same as ``key.startswith(prefix + '/')``, so ``t1`` never covers ``t10``.
    """
    items = [
        F.when(F.size(segments) > d,
               F.struct(F.lit(d).alias("depth"),
                        F.array_join(F.slice(segments, 1, d), "/").alias("prefix")))
        for d in sorted(set(depths))
    ]
    if not items:
        return F.array().cast("array<struct<depth:int,prefix:string>>")
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def segments_after(segments: Column, depth: Column) -> Column:
    """The segments of a key that follow a location of the given depth."""
    return F.slice(segments, depth + 1, F.size(segments) - depth)


def partition_name(relative_segments: Column) -> Column:
    """Segments containing '=' joined by '/', or NULL when there are none."""
    joined = F.array_join(F.filter(relative_segments, lambda s: s.contains("=")), "/")
    return F.when(joined != "", joined)


def is_hidden(segments: Column) -> Column:
    """True when a directory segment of the full key starts with '.'."""
    dirs = F.slice(segments, 1, F.greatest(F.size(segments) - 1, F.lit(0)))
    return F.exists(dirs, lambda s: s.startswith("."))


def top_prefix(key: Column) -> Column:
    """First two '/'-separated segments of a key (the whole key if fewer)."""
    segs = key_segments(key)
    return F.when(F.size(segs) <= 2, key).otherwise(F.array_join(F.slice(segs, 1, 2), "/"))
