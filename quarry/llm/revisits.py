"""Resolve "not modified" captures of a web archive to the response they stand for.

A crawler that gets status 304 stores no content: the page is the one it fetched before. Each
such revisit is joined as of its time to the latest earlier full response of the same
canonical URL, if its validators agree with that response.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Headers that a 304 response may update in the stored one.
PERMITTED_HEADERS = ["cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary"]
# Query parameters that don't select content.
TRACKING = r"(?:utm_[^=&]*|gclid|fbclid|ref|sessionid)"
# Captures of one URL are searched in periods of this many seconds, so that a URL with very
# many captures is dealt over many tasks.
PERIOD = 6 * 3600


def canonical_url(url: F.Column) -> F.Column:
    """One spelling per page: no scheme, ``www.``, default port, fragment, tracking parameters or
    final slash; a lower-case host; sorted parameters. Null for a URL without host."""
    bare = F.regexp_replace(F.trim(url), r"#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^(?:[A-Za-z][\w+.-]*:)?//([^/?]*)", 1)), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^(?:[A-Za-z][\w+.-]*:)?//[^/?]*([^?]*)", 1), r"/+$", "")
    parameters = F.filter(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"),
                          lambda p: (p != "") & ~p.rlike(f"^{TRACKING}(=|$)"))
    query = F.array_join(F.sort_array(parameters), "&")
    return F.when(host != "", F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def _headers(headers: F.Column) -> F.Column:
    """Headers with lower-case names; of names that differ in case only, the last value counts."""
    pairs = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    return F.aggregate(pairs, F.create_map().cast("map<string,string>"), lambda known, pair: F.map_concat(
        F.map_filter(known, lambda k, _: k != F.lower(pair["key"])), F.create_map(F.lower(pair["key"]), pair["value"])))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Find the response behind every capture with status 304.

    ``captures`` has ``capture_id``, ``url``, ``captured_at`` (timestamp), ``status``, ``headers``
    (map) and ``payload_digest``. Returns one row per revisit: ``capture_id``, ``url``,
    ``captured_at``, ``source_id`` and ``payload_digest`` of the response (status 200) it repeats,
    the response's ``headers`` updated by the revisit's permitted ones, and ``outcome``:
    ``resolved``, ``changed`` (an ETag, or without one a modification date, differs from that of
    the latest earlier response) or ``no_response``. Only resolved revisits have a source.

    Of responses at the same time the one with the largest id counts; a response at the time of
    the revisit isn't earlier. Captures without URL or time are resolved to nothing. Repeated
    rows are kept; other columns are ignored.
    """
    rows = captures.where(F.col("status").isin(200, 304)).select(
        "capture_id", "url", "captured_at", "status", "payload_digest", _headers(F.col("headers")).alias("headers"),
        canonical_url(F.col("url")).alias("page"), F.unix_micros("captured_at").alias("at"))
    rows = rows.withColumn("period", F.floor(F.col("at") / (PERIOD * 1_000_000))).withColumn(
        "response", F.when((F.col("status") == 200) & F.col("at").isNotNull() & F.col("page").isNotNull(),
                           # Headers as a sorted list, since maps can't be compared.
                           F.struct("at", "capture_id", "payload_digest", F.sort_array(F.map_entries("headers")).alias("headers"))))
    # The latest response of all earlier periods: one row per page and period with captures.
    before = F.max("last").over(Window.partitionBy("page").orderBy("period").rowsBetween(Window.unboundedPreceding, -1))
    periods = (rows.groupBy("page", "period").agg(F.max("response").alias("last"))
               .select("page", "period", before.alias("before")))
    # The latest response of the same period, at an earlier time.
    within = F.max("response").over(
        Window.partitionBy("page", "period").orderBy("at").rangeBetween(Window.unboundedPreceding, -1))
    joined = (rows.withColumn("within", within).where("status = 304").join(periods, ["page", "period"], "left")
              .withColumn("source", F.coalesce("within", "before"))
              .withColumn("stored", F.map_from_entries("source.headers")))

    def differs(name: str) -> F.Column:
        """Null if either side lacks the header; a weak ETag equals its strong form."""
        return F.regexp_replace(F.col("headers")[name], "^W/", "") != F.regexp_replace(F.col("stored")[name], "^W/", "")

    outcome = (F.when(F.col("source").isNull(), "no_response")
               .when(F.coalesce(differs("etag"), differs("last-modified"), F.lit(False)), "changed").otherwise("resolved"))
    updates = F.map_filter("headers", lambda name, _: name.isin(*PERMITTED_HEADERS))
    merged = F.map_concat(F.map_filter("stored", lambda name, _: ~F.map_contains_key(updates, name)), updates)

    def if_resolved(value: F.Column) -> F.Column:
        return F.when(F.col("outcome") == "resolved", value)

    return joined.withColumn("outcome", outcome).select(
        "capture_id", "url", "captured_at", if_resolved(F.col("source.capture_id")).alias("source_id"),
        if_resolved(F.col("source.payload_digest")).alias("payload_digest"), if_resolved(merged).alias("headers"), "outcome")
