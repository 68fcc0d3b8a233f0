"""Web captures whose server answered "not modified": each takes its content from an earlier full response.

A revisit belongs to the latest earlier full response for its canonical URL.  That as-of join runs inside blocks
of one hour for each URL, and what a block starts with comes from the last response of the blocks before it, so a
URL that holds a large share of all captures is spread over many groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers of a "not modified" answer that replace those of the stored response.
UPDATED_HEADERS = ["cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary"]
CONTENT = ["record_id", "etag", "modified", "headers"]


def canonical_url(url: Column) -> Column:
    """Lower-case scheme and host, no fragment, default port or final dot of the host, sorted query, a path always."""
    whole = F.trim(F.regexp_replace(url, "#.*$", ""))
    origin = F.lower(F.regexp_extract(whole, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?]*", 0))
    origin = F.regexp_replace(F.regexp_replace(F.regexp_replace(origin, r"^(http://.*):80$", "$1"), r"^(https://.*):443$", "$1"), r"\.$", "")
    rest = F.regexp_replace(whole, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?]*", "")
    path = F.regexp_extract(rest, r"^[^?]*", 0)
    query = F.array_join(F.sort_array(F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&")), "&")
    return F.concat(origin, F.when(path == "", "/").otherwise(path), F.when(query == "", "").otherwise(F.concat(F.lit("?"), query)))


def lower_names(headers: Column) -> Column:
    """Headers with names in lower case; of names that differ in case only, the first counts.  Null gives none."""
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(F.trim(e["key"])).alias("key"), e["value"].alias("value")))
    names = F.transform(entries, lambda e: e["key"])
    first = F.filter(entries, lambda e, k: F.array_position(names, e["key"]) == k + 1)
    return F.coalesce(F.map_from_entries(first), F.map_from_entries(F.array().cast("array<struct<key:string,value:string>>")))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row for each capture: ``record_id``, ``url`` (canonical), ``captured_at``, ``outcome``, ``content_id``, ``headers``.

    ``captures`` has ``record_id``, ``url``, ``captured_at``, ``status`` (HTTP) and ``headers`` (a map); other
    columns are left out and repeated rows stay repeated.  ``content_id`` is the record whose body holds the
    content.  Outcomes:

    - ``full``: a response with status 200, which is its own content;
    - ``resolved``: a 304 whose validators agree with the latest earlier full response, whose headers it updates;
    - ``changed``: a 304 whose entity tag, or without one whose modification time, names another version;
    - ``unknown``: a 304 without any earlier full response, or with no validator in common with it;
    - ``other``: any other or no status, and captures without a URL or time.

    Of captures at the same time, full responses come first, then the order is by ``record_id``.
    """
    headers = lower_names(F.col("headers"))
    known = F.col("url").isNotNull() & F.col("captured_at").isNotNull()
    kind = F.when(known & (F.col("status") == 200), "full").when(known & (F.col("status") == 304), "revisit").otherwise("other")
    rows = captures.select(
        "record_id", canonical_url(F.col("url")).alias("url"), "captured_at", kind.alias("kind"), headers.alias("headers")
    ).withColumns({
        "etag": F.regexp_replace(F.col("headers")["etag"], "^W/", ""),
        "modified": F.col("headers")["last-modified"],
        "hour": F.date_trunc("hour", "captured_at"),
    })
    others = rows.where("kind = 'other'")
    rows = rows.where("kind <> 'other'")

    content = F.when(F.col("kind") == "full", F.struct(*CONTENT))
    order = ["captured_at", F.col("kind") != "full", "record_id"]
    in_hour = Window.partitionBy("url", "hour").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("near", F.last(content, ignorenulls=True).over(in_hour))

    # max_by passes over rows whose order is null, so only full responses count.
    moment = F.when(F.col("kind") == "full", F.struct("captured_at", "record_id"))
    hours = rows.groupBy("url", "hour").agg(F.max_by(content, moment).alias("last"))
    before = Window.partitionBy("url").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("url", "hour", F.last("last", ignorenulls=True).over(before).alias("carried"))
    rows = rows.join(carried, ["url", "hour"]).withColumn("source", F.coalesce("near", "carried"))

    same = F.coalesce(F.col("etag") == F.col("source.etag"), F.col("modified") == F.col("source.modified"))
    outcome = F.when(F.col("kind") == "full", "full").when(same, "resolved").when(~same, "changed").otherwise("unknown")
    kept = F.map_filter("source.headers", lambda k, _: ~F.array_contains(F.map_keys("updates"), k))
    rows = rows.withColumn("outcome", outcome).withColumn("updates", F.map_filter("headers", lambda k, _: k.isin(UPDATED_HEADERS)))
    merged = F.when(F.col("outcome") == "resolved", F.map_concat(kept, "updates")).otherwise(F.col("headers"))
    source = F.when(F.col("outcome").isin("full", "resolved"), F.col("source.record_id"))
    resolved = rows.select("record_id", "url", "captured_at", "outcome", source.alias("content_id"), merged.alias("headers"))
    rest = others.select("record_id", "url", "captured_at", F.lit("other").alias("outcome"), F.lit(None).cast(others.schema["record_id"].dataType).alias("content_id"), "headers")
    return resolved.union(rest)
