"""Resolution of not-modified revisits in web archives.

A crawler that is told a page has not changed records no body, only the headers of
that answer. This finds for each such revisit the latest earlier full response to
the same canonical address, checks that the answer's validators don't contradict
it, and gives the revisit that response's body and headers, updated by those headers
that a not-modified answer may change.

The as-of join sorts captures by address and time into ranges of about equal size,
so one address with very many captures spreads over tasks. Each range is searched
by itself; revisits at its beginning take the last full response of earlier ranges.

Captures at the same time are taken by id, full responses first. Revisits without
address or time, or without an earlier full response, have status ``no_response``;
those whose validators differ have ``changed``. Neither gets a body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.common import saved

#: Headers that describe the body or the connection, which a not-modified answer can't change.
KEPT_HEADERS = ("content-length", "content-encoding", "content-type", "content-range", "transfer-encoding",
                "connection", "keep-alive", "trailer", "upgrade", "te", "proxy-authenticate", "proxy-authorization")


def canonical_url(url: Column) -> Column:
    """The address without scheme, user, leading ``www``, default port, fragment and final slash.

    The host is in lower case and the query's parts are in order.
    """
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.lower(F.regexp_extract(bare, r"^[^/?]*", 0))
    host = F.regexp_replace(F.regexp_replace(host, r"^.*@", ""), r"^www\d*\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), "/+$", "")
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def lower_headers(headers: Column) -> Column:
    """Headers by their names in lower case; of repeated names the last counts."""
    pairs = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.array_distinct(F.transform(pairs, lambda e: e["key"]))
    return F.map_from_arrays(names, F.transform(names, lambda n: F.element_at(
        F.filter(pairs, lambda e: e["key"] == n), -1)["value"]))


def same_version(revisit: Column, response: Column) -> Column:
    """Whether validators agree: entity tags if both have one, else dates; absent ones don't object."""
    tag = lambda h: F.regexp_replace(h["etag"], "^W/", "")
    return F.coalesce(tag(revisit) == tag(response), revisit["last-modified"] == response["last-modified"], F.lit(True))


def merged_headers(revisit: Column, response: Column) -> Column:
    """The response's headers, updated by those of the revisit that may change."""
    news = F.map_filter(revisit, lambda k, v: ~k.isin(*KEPT_HEADERS) & v.isNotNull())
    return F.map_concat(F.map_filter(response, lambda k, v: ~F.coalesce(F.map_contains_key(news, k), F.lit(False))), news)


def _latest_responses(captures: DataFrame) -> DataFrame:
    """revisit, response: the id of the latest earlier full response, for revisits that have one."""
    order = ["address", "at", "revisit", "id"]
    ranges = captures.where("address is not null and at is not null").repartitionByRange(*order)
    ranges = saved(ranges.withColumn("range", F.spark_partition_id()), "capture-ranges")
    full = F.when(~F.col("revisit"), F.struct("at", "id"))
    inside = ranges.withColumn("response", F.last(full, ignorenulls=True).over(
        Window.partitionBy("range", "address").orderBy("at", "revisit", "id")))
    # One row per range and address that ends or starts there; a long run of ranges hands its last response on.
    edges = Window.partitionBy("range")
    ends = ranges.groupBy("range", "address").agg(F.max(full).alias("last")).withColumn(
        "first_here", F.col("address") == F.min("address").over(edges)).withColumn(
        "last_here", F.col("address") == F.max("address").over(edges)).where("first_here or last_here")
    before = Window.partitionBy("address").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = saved(ends.select(F.col("range").alias("in_range"), F.col("address").alias("of"), F.last(
        "last", ignorenulls=True).over(before).alias("carried")).where("carried is not null"), "carried-responses")
    revisits = inside.where("revisit").join(
        carried, (F.col("range") == F.col("in_range")) & (F.col("address") == F.col("of")), "left")
    return revisits.select(F.col("id").alias("revisit"), F.coalesce("response", "carried")["id"].alias("response")).where(
        "response is not null")


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per revisit of ``captures`` (id, url, at, revisit, headers, body); ids are distinct.

    Returns id, url, at, status, response_id, headers and body.
    """
    rows = captures.select("id", "url", "at", F.coalesce("revisit", F.lit(False)).alias("revisit"),
                           lower_headers(F.coalesce("headers", F.create_map().cast("map<string,string>"))).alias("headers"),
                           "body")
    keys = rows.select("id", canonical_url(F.col("url")).alias("address"), "at", "revisit")
    found = saved(_latest_responses(keys), "latest-responses")
    asked = rows.where("revisit").drop("body", "revisit").join(
        found.withColumnRenamed("revisit", "id"), "id", "left")
    responses = rows.where("not revisit").select(
        F.col("id").alias("response"), F.col("headers").alias("old"), F.col("body").alias("old_body"))
    joined = asked.join(responses, "response", "left")
    fits = F.col("response").isNotNull() & same_version(F.col("headers"), F.col("old"))
    return joined.select(
        "id", "url", "at", F.when(F.col("response").isNull(), "no_response").when(fits, "resolved").otherwise(
            "changed").alias("status"), F.col("response").alias("response_id"),
        F.when(fits, merged_headers(F.col("headers"), F.col("old"))).otherwise(F.col("headers")).alias("headers"),
        F.when(fits, F.col("old_body")).alias("body"))
