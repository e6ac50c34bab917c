"""Resolve "not modified" captures of a web archive to the earlier response that they stand for."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers of a "not modified" answer that never replace those of the stored response: they
#: describe the message itself or its connection.
KEPT_HEADERS = ("connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
                "proxy-authenticate", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade")


def canonical_url(url: Column) -> Column:
    """A URL without what doesn't change the page: scheme, ``www.``, port 80 or 443, fragment,
    tracking parameters, parameter order, a final slash and the host's case. Null stays null."""
    bare = F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://|#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^([^/?]*)", 1)), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    pairs = F.array_sort(F.filter(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"),
                                  lambda p: (p != "") & ~p.rlike(r"^(utm_[a-z]+|gclid|fbclid)(=|$)")))
    return F.concat(host, path, F.when(F.size(pairs) > 0, F.concat(F.lit("?"), F.array_join(pairs, "&"))).otherwise(""))


def _lower_keys(headers: Column) -> Column:
    """Header names in lower case. Of names that differ in case only, the first stays."""
    names = F.transform(F.map_keys(headers), F.lower)
    single = F.array_distinct(names)
    values = F.transform(single, lambda n: F.element_at(F.map_values(headers), F.array_position(names, n).cast("int")))
    return F.coalesce(F.map_from_arrays(single, values), F.create_map().cast("map<string,string>"))


def resolve_revisits(captures: DataFrame, record: str = "record_id", url: str = "url", time: str = "fetched_at",
                     status: str = "status", headers: str = "headers") -> DataFrame:
    """One row per "not modified" capture (status 304), with the stored response it stands for.

    That is the latest full response (status 200) of the same canonical URL that was fetched
    earlier; of several at one time, the one with the highest ``record``. Columns:
    ``record_id``, ``url_key``, ``fetched_at``, ``payload_record_id`` (the response found, whose
    body is the page), ``outcome`` and ``merged_headers``. The outcome is

    * ``resolved``: the entity tags agree (weak ones count as strong) or, where one side has
      none, the modification dates do,
    * ``changed``: they differ, so the body of that response isn't the page any more,
    * ``unchecked``: no validator stands on both sides,
    * ``missing``: there is no earlier response, or the capture has no URL or time.

    Only resolved captures have ``merged_headers``: the response's headers, replaced and completed
    by those of the capture except ``KEPT_HEADERS``, names in lower case.

    Repeated captures are resolved each. Bodies aren't moved; join them by ``payload_record_id``.
    """
    rows = captures.select(F.col(record).alias("record_id"), canonical_url(F.col(url)).alias("url_key"), F.col(time).cast("timestamp").alias("fetched_at"),
                           F.col(status).alias("status"), _lower_keys(F.col(headers)).alias("headers")).where("status IN (200, 304)")
    usable = rows.where("url_key IS NOT NULL AND fetched_at IS NOT NULL").withColumn("at", F.unix_micros("fetched_at"))
    # A page may hold a large share of all captures, so each page's time line is cut into cells.
    known = usable.agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"), F.max("at").alias("last")).first()
    width = ((known["last"] or 0) - (known["first"] or 0)) // (math.isqrt(known["n"]) + 1) + 1
    cells = usable.withColumn("cell", F.expr(f"(at - {known['first'] or 0}L) div {width}L"))
    is_full, order = F.col("status") == 200, F.struct("at", "record_id")
    full = F.when(is_full, F.struct("record_id", "headers"))
    latest = lambda what: F.max_by(what, F.when(is_full, order))
    before = Window.partitionBy("url_key").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    carried = (cells.groupBy("url_key", "cell").agg(latest(full).alias("full"), F.max(F.when(is_full, order)).alias("order"))
               .select("url_key", "cell", F.last("full", ignorenulls=True).over(before).alias("carried")))
    inside = Window.partitionBy("url_key", "cell").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    found = (cells.withColumn("near", latest(full).over(inside)).where("status = 304")
             .join(carried, ["url_key", "cell"]).withColumn("full", F.coalesce("near", "carried")))
    lost = rows.where("status = 304 AND (url_key IS NULL OR fetched_at IS NULL)")
    columns = ("record_id", "url_key", "fetched_at", "headers", "full")
    every = found.select(*columns).unionByName(lost.withColumn("full", F.lit(None)).select(*columns))

    tags = [F.regexp_replace(F.element_at(h, "etag"), r"^\s*W/", "") for h in (F.col("headers"), F.col("full.headers"))]
    dates = [F.element_at(h, "last-modified") for h in (F.col("headers"), F.col("full.headers"))]
    agree = F.coalesce(tags[0] == tags[1], dates[0] == dates[1])
    outcome = F.when(F.col("full").isNull(), "missing").when(agree, "resolved").when(~agree, "changed").otherwise("unchecked")
    new = F.map_filter("headers", lambda name, _: ~name.isin(*KEPT_HEADERS))
    merged = F.map_concat(F.map_filter("full.headers", lambda name, _: ~F.array_contains(F.map_keys(new), name)), new)
    return every.select("record_id", "url_key", "fetched_at", F.col("full.record_id").alias("payload_record_id"),
                        outcome.alias("outcome"), F.when(outcome == "resolved", merged).alias("merged_headers"))
