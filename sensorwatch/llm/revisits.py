"""Full captures for "not modified" answers in a web archive.

A crawler that asks for a page again may be told that nothing changed.  Such a
revisit record has headers but no page.  It is resolved with the latest earlier
full response for the same canonical URL, if their validators agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorwatch.llm.frames import saved

#: Headers that a 304 answer may update in the stored response.
UPDATED_HEADERS = ("age", "cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
#: Query parameters that tell where a visitor came from, not which page it is.
TRACKING = r"(?:utm_[a-z]+|ref|gclid|fbclid)"
#: Captures of one URL are searched in stretches of so many seconds.
STRETCH_SECONDS = 6 * 3600


def canonical_url(url: Column) -> Column:
    """One spelling for the addresses of a page.

    Drops the scheme, ``www.``, default ports, fragments, tracking parameters
    and closing slashes; lower-cases the host; sorts the parameters.
    """
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), r"#.*$", ""), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.lower(F.regexp_extract(bare, r"^([^/?]*)", 1))
    host = F.regexp_replace(F.regexp_replace(host, r":(80|443)$", ""), r"^www\d*\.", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&")
    query = F.array_join(F.sort_array(F.filter(query, lambda p: (p != "") & ~p.rlike(f"^{TRACKING}(=|$)"))), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def lower_keys(headers: Column) -> Column:
    """A header map with lower-case names; of names that differ in case only, the last value in order stays."""
    entries = F.sort_array(F.map_entries(headers))
    names = F.array_distinct(F.transform(entries, lambda e: F.lower(e["key"])))
    value = lambda name: F.element_at(F.filter(entries, lambda e: F.lower(e["key"]) == name), -1)["value"]
    return F.coalesce(F.map_from_arrays(names, F.transform(names, value)), F.create_map().cast("map<string,string>"))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Pairs every revisit with the full response that it stands for.

    ``captures`` holds ``record_id, url, captured_at, status, headers, payload``;
    revisits have status 304, full responses 200.  A row per revisit comes back:
    ``record_id, url, captured_at, outcome, response_id, headers, payload``.

    ``outcome`` is ``resolved``; ``no_response``, if none with the URL is earlier
    (at the same time is not earlier; of several at one time, the largest id
    counts); or ``changed``, if both records have an ETag and they differ, or,
    without ETags on both, different Last-Modified dates.  Only resolved rows
    have a response's id and payload.  Their headers are the response's, updated
    with those that a 304 answer may change; other rows keep their own.
    A null URL or time resolves nothing.  Ids name one record each; equal rows
    are one record.
    """
    known = captures.select("record_id", "url", "captured_at", "status", lower_keys(F.col("headers")).alias("headers"))
    known = known.where("status IN (200, 304)").withColumn("page", canonical_url(F.col("url")))
    weak = lambda tag: F.regexp_replace(tag, r"^W/", "")
    narrow = known.select(
        "record_id", "page", F.unix_micros(F.col("captured_at").cast("timestamp")).alias("at"), (F.col("status") == 200).alias("full"), weak(F.col("headers")["etag"]).alias("etag"), F.col("headers")["last-modified"].alias("modified")
    ).dropDuplicates(["record_id", "page", "at", "full"])
    narrow = saved(narrow.withColumn("stretch", F.floor(F.col("at") / (STRETCH_SECONDS * 1_000_000))), "revisits")

    # As-of search by stretches of time, so that a much-visited page is not one task:
    # the latest response before a stretch is carried into it.
    response = F.when(F.col("full"), F.struct("at", "record_id", "etag", "modified"))
    known_page = narrow.where("page IS NOT NULL AND at IS NOT NULL")
    ends = known_page.where("full").groupBy("page", "stretch").agg(F.max(response).alias("last"))
    visited = known_page.select("page", "stretch").distinct().join(ends, ["page", "stretch"], "left")
    before = Window.partitionBy("page").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = visited.select("page", "stretch", F.max("last").over(before).alias("carried"))
    earlier = Window.partitionBy("page", "stretch").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    found = known_page.withColumn("own", F.max(response).over(earlier)).where("NOT full").join(carried, ["page", "stretch"])
    found = found.withColumn("response", F.coalesce("own", "carried"))
    differ = F.coalesce(F.col("etag") != weak(F.col("response.etag")), F.col("modified") != F.col("response.modified"), F.lit(False))
    found = found.select("record_id", F.when(F.col("response").isNull(), "no_response").when(differ, "changed").otherwise("resolved").alias("outcome"), F.col("response.record_id").alias("response_id"))
    found = found.withColumn("response_id", F.when(F.col("outcome") == "resolved", F.col("response_id")))

    revisits = known.where("status = 304").select("record_id", "url", "captured_at", "headers").dropDuplicates(["record_id", "url", "captured_at"])
    responses = captures.where("status = 200").select(F.col("record_id").alias("response_id"), lower_keys(F.col("headers")).alias("stored"), "payload")
    responses = responses.join(found.select("response_id").distinct(), "response_id", "left_semi").dropDuplicates(["response_id"])
    update = F.map_filter("headers", lambda name, _: name.isin(*UPDATED_HEADERS))
    kept = F.map_filter("stored", lambda name, _: ~F.array_contains(F.map_keys(update), name))
    judged = saved(revisits.join(found, "record_id", "left").withColumn("outcome", F.coalesce("outcome", F.lit("no_response"))), "revisits-judged")
    columns = ["record_id", "url", "captured_at", "outcome", "response_id", "headers", "payload"]
    resolved = judged.where("response_id IS NOT NULL").join(responses, "response_id").withColumn("headers", F.map_concat(kept, update))
    # The others stay out of the join, where their null ids would all meet in one task.
    others = judged.where("response_id IS NULL").withColumn("payload", F.lit(None).cast(captures.schema["payload"].dataType))
    return resolved.select(columns).unionByName(others.select(columns))
