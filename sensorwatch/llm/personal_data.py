"""Personal data in texts: exact formats, and candidates judged by boosted trees.

E-mail addresses, IP addresses, card numbers and phone numbers in their exact
formats are always reported.  Looser generators propose more spans, which may
overlap; boosted trees that know the exact finds as good examples score them by
format and context, and those above a calibrated threshold are added.

All of it is built-in functions.  Texts are searched once for regions that can
hold a find; everything else looks at these short regions only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.llm.frames import free_name, saved
from sensorwatch.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
RUN = 128  #: matches whose positions are summed up in one list
BIN = 64  #: code points of a text in which overlapping spans are looked for together

# Regions: maximal runs of the characters of numbers, with a bracket before them, and of addresses with an @ in them.
NUMBER_REGION = r"\(?[+0-9][+0-9\x20().-]{6,}+"
ADDRESS_REGION = r"(?<![A-Za-z0-9._%+@-])[A-Za-z0-9._%+-]*+@[A-Za-z0-9._%+@-]++"

# The formats, to be searched in regions that ``email_ready`` and ``card_ready`` have
# prepared.  They need no repeated groups, on which Java's matcher recurses, and start
# only where a match can, so that long runs take linear time.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++\.[A-Za-z0-9.-]++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9][0-9\x20-]++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

FEATURES = ("digits", "letters", "length", "groups", "longest", "dots", "dashes", "spaces", "brackets", "at", "check_digit", "after_letter", "after_digit", "after_mark", "after_contact_word", "after_version_word")


def find_spans(text: Column, pattern: str) -> Column:
    """All matches, as structs ``start, end, found, before``: code points, and the text since the last match."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.slice(F.split(text, pattern, -1), 1, F.size(found))
    none = F.array().cast("array<struct<start:int,end:int,found:string,before:string>>")
    start = lambda so_far, match: so_far["at"] + F.length(match["before"])

    def add(so_far: Column, match: Column) -> Column:  # copies the list, so that it must stay short
        end = start(so_far, match) + F.length(match["found"])
        span = F.struct(start(so_far, match).alias("start"), end.alias("end"), match["found"].alias("found"), match["before"].alias("before"))
        return F.struct(end.alias("at"), F.concat(so_far["spans"], F.array(span)).alias("spans"))

    matches = F.zip_with(between, found, lambda b, f: F.struct(b.alias("before"), f.alias("found")))
    # The outer transform names the list, so that the text is searched once and not for each run.
    runs = F.transform(F.array(matches), lambda m: F.transform(F.sequence(F.lit(0), F.floor(F.size(m) / RUN).cast("int")), lambda i: F.slice(m, i * RUN + 1, RUN)))[0]
    place = lambda done, run: F.concat(done, F.array(F.aggregate(run, F.struct(F.element_at(done, -1)["at"].alias("at"), none.alias("spans")), add)))
    return F.aggregate(runs, F.array(F.struct(F.lit(0).alias("at"), none.alias("spans"))), place, lambda done: F.flatten(F.transform(done, lambda r: r["spans"])))


def email_ready(region: Column) -> Column:
    """Turns dots that can't be inside a domain into another character of local parts."""
    return F.regexp_replace(region, r"\.(?![A-Za-z0-9-])", "_")


def card_ready(region: Column) -> Column:
    """Turns spaces and dashes that aren't single ones between digits into a bracket."""
    return F.regexp_replace(region, r"(?<![0-9])[\x20-]|[\x20-](?![0-9])", "(")


def digits(text: Column) -> Column:
    return F.regexp_replace(text, r"[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    backwards = F.reverse(number)
    value = lambda i: F.substring(backwards, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
    folded = lambda v: v - F.when(v > 9, 9).otherwise(0)
    return F.aggregate(F.sequence(F.lit(1), F.greatest(F.length(number), F.lit(1))), F.lit(0), lambda s, i: s + folded(value(i))) % 10 == 0


def exact_spans(region: Column) -> Column:
    """Finds in the exact formats within a region: structs ``kind, start, end``."""
    size = lambda s: F.length(digits(s["found"]))
    octet = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    numbers = F.when(F.contains(region, F.lit("@")), "").otherwise(region)  # an address region may cut numbers short
    valid = (
        (email_ready(region), EMAIL, lambda s: F.lit(True)),
        (numbers, IP, lambda s: s["found"].rlike(rf"^{octet}\.{octet}\.{octet}\.{octet}$")),
        (card_ready(numbers), CARD, lambda s: F.when(size(s).between(13, 19), passes_luhn(digits(s["found"]))).otherwise(False)),
        (numbers, PHONE, lambda s: size(s).between(9, 15)),
    )

    def of_kind(n: int, text: Column, pattern: str, test: Callable[[Column], Column]) -> Column:
        return F.transform(F.filter(find_spans(text, pattern), test), lambda s: F.struct(F.lit(n).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    spans = [of_kind(n, *v) for n, v in enumerate(valid)]
    return F.concat(*spans)


def candidate_spans(region: Column) -> Column:
    """Loose proposals within a region, overlapping: structs ``start, end, found, before``.

    The region from its first to its last letter or digit, and the parts of it
    between double spaces or marks.
    """
    return F.array_distinct(F.concat(find_spans(region, r"\(?[A-Za-z0-9](?:.*[A-Za-z0-9])?"), find_spans(region, r"(?<![A-Za-z0-9])\(?[A-Za-z0-9]++(?:[^A-Za-z0-9]{1,2}[A-Za-z0-9]++){1,8}")))


def with_features(candidates: DataFrame) -> DataFrame:
    """Adds the trees' FEATURES to ``found`` and ``context``, the text before it."""
    found, context = F.col("found"), F.col("context")
    count = lambda pattern: F.length(found) - F.length(F.regexp_replace(found, pattern, ""))
    parts = F.split(found, r"[^A-Za-z0-9]+")
    flag = lambda pattern: context.rlike(pattern).cast("int")
    values = (
        count("[0-9]"), count("[A-Za-z]"), F.length(found), F.size(parts), F.array_max(F.transform(parts, F.length)), count(r"\."), count("-"), count(" "), count(r"[()]"), count("@"), F.when(F.length(digits(found)).between(13, 19), passes_luhn(digits(found))).otherwise(False),
        flag(r"[A-Za-z]$"), flag(r"[0-9]$"), flag(r"[=:\"'#$]\s*$"), flag(r"(?i)(tel|phone|call|fax|mobile|mail|contact)\W*$"), flag(r"(?i)(version|v|no|id|license|isbn)\W*$"),
    )
    return candidates.select("*", *(v.cast("double").alias(f) for f, v in zip(FEATURES, values, strict=True)))


def known_examples(candidates: DataFrame) -> DataFrame:
    """All examples of known truth: ``good, kind, found, context, calibrates``.

    Good are the exact finds, and phone numbers among them without their country
    code.  Bad are candidates that break their kind's format or go on a word, and
    date, version, order and quoted numbers, one written for each good example.
    """
    breaks = (F.col("kind") < 2) | ((F.col("kind") == 2) & ~passes_luhn(digits(F.col("found")))) | F.col("context").rlike("[A-Za-z0-9]$")
    known = candidates.where((F.col("good") == 1) | breaks)
    part = F.pmod(F.xxhash64("row", "start", "end"), F.lit(1_000_000_000))
    known = saved(known.select("good", "kind", "found", "context", part.alias("part")), "personal-data-known")
    good = known.where("good = 1")
    national = good.where("kind = 3").withColumn("found", F.regexp_replace("found", r"^[0-9]{1,3}[^0-9(]+(?=[0-9(])", "")).where(F.length(digits(F.col("found"))) >= 9)

    number = F.rpad(F.regexp_replace(F.xxhash64("part").cast("string"), "-", ""), 19, "7")
    d = lambda at, size=1: F.substring(number, at, size)
    written = F.array(*(F.struct(F.concat(*(F.lit(x) if isinstance(x, str) else x for x in found)).alias("found"), context.alias("context")) for found, context in (
        (("20", d(1, 2), "-0", d(3), "-1", d(4), " 1", d(5)), F.col("context")),
        (("1", d(1), ".0", d(2), ".20", d(3, 2), " 1", d(5)), F.col("context")),
        (("20", d(1, 2), "0", d(3), "1", d(4), "1", d(5), "3", d(6)), F.col("context")),
        ((d(1), ".", d(2, 2), ".", d(4), ".", d(5, 5)), F.lit("see version ")),
        ((d(1, 10),), F.lit("your order no ")),
        ((d(1, 3), "-", d(4, 7)), F.lit("your order no ")),
        ((d(1, 11),), F.lit('the key = "')),
    )))
    others = good.withColumn("other", F.get(written, F.pmod(F.xxhash64("part", F.lit(1)), F.size(written)).cast("int"))).select(F.lit(0).alias("good"), F.lit(3).alias("kind"), "other.found", "other.context", "part")
    return known.unionByName(national).unionByName(others).withColumn("calibrates", F.col("part") % 5 == 0)


def judged(candidates: DataFrame) -> DataFrame:
    """The candidates that the trees accept, by a model fitted on all ``known_examples``.

    Examples with equal features are one row that weighs as much as they do;
    good and bad ones have the same weight in all.
    A fifth of the examples is set aside to calibrate: a score must exceed 0.5
    and that of 99 in 100 bad examples of its kind.  Candidates of unknown truth
    have no part in this, so any share of them can be accepted.  Without
    examples of both sorts, none is.
    """
    alike = with_features(known_examples(candidates)).groupBy("good", "kind", *FEATURES, "calibrates").agg(F.count("*").alias("times"))
    examples = saved(alike, "personal-data-examples")
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    examples = assembler.transform(examples)
    fitted = examples.where("NOT calibrates")
    totals = {r.good: r.total for r in fitted.groupBy("good").agg(F.sum("times").alias("total")).collect()}
    if len(totals) < 2:
        return candidates.where("false").withColumn("score", F.lit(0.0))
    fitted = fitted.withColumn("weight", F.col("times") * F.when(F.col("good") == 1, totals[0] / totals[1]).otherwise(1.0))
    model = GBTClassifier(labelCol="good", weightCol="weight", maxIter=8, maxDepth=3, seed=7).fit(fitted)
    score = vector_to_array("probability")[1]
    limits = model.transform(examples.where("calibrates AND good = 0")).groupBy("kind").agg(F.percentile(score, 0.99, F.col("times")).alias("limit"))
    limit = F.lit(0.5)
    for row in limits.collect():  # a row per kind
        limit = F.when(F.col("kind") == row.kind, max(0.5, row.limit)).otherwise(limit)
    return model.transform(assembler.transform(with_features(candidates))).withColumn("score", score).where(F.col("score") > limit).select(*candidates.columns, "score")


def personal_spans(docs: DataFrame) -> DataFrame:
    """All finds of each row: ``doc_id, text_key, spans``, sorted structs ``kind, start, end, exact``.

    ``kind`` is a position in KINDS, ``text_key`` a hash of id and text.  A null
    text is empty.
    """
    numbers = find_spans(F.col("text"), NUMBER_REGION)
    addresses = F.when(F.contains("text", F.lit("@")), find_spans(F.col("text"), ADDRESS_REGION))
    short = lambda spans: F.transform(spans, lambda s: F.struct(s["start"].alias("at"), s["found"].alias("region"), F.right(s["before"], F.lit(16)).alias("lead")))
    found = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("text_key"), F.coalesce(short(numbers), F.array()).alias("numbers"), F.coalesce(short(addresses), F.array()).alias("addresses"))
    rows = saved(found.withColumn("row", F.monotonically_increasing_id()), "personal-data-regions")
    regions = rows.select("row", F.explode(F.concat("numbers", "addresses")).alias("r")).select("row", "r.*")
    exact = saved(regions.select("row", "at", F.explode(exact_spans(F.col("region"))).alias("s")).select("row", "s.kind", (F.col("at") + F.col("s.start")).alias("start"), (F.col("at") + F.col("s.end")).alias("end")).distinct(), "personal-data-exact")

    loose = regions.select("row", "at", "lead", F.explode(candidate_spans(F.col("region"))).alias("s"))
    size = F.length(digits(F.col("found")))
    kind = F.when(F.contains("found", F.lit("@")), 0).when(F.col("found").rlike(r"^[0-9]+(\.[0-9]+){3}$"), 1).when(size.between(9, 15), 3).when(size.between(16, 19), 2)
    loose = loose.select("row", (F.col("at") + F.col("s.start")).alias("start"), (F.col("at") + F.col("s.end")).alias("end"), "s.found", F.right(F.concat("lead", F.regexp_replace("s.before", r"\+", "")), F.lit(16)).alias("context"))
    loose = saved(loose.withColumn("kind", kind).where("kind IS NOT NULL").distinct(), "personal-data-candidates")
    bins = F.explode(F.sequence(F.floor(F.col("start") / BIN), F.floor((F.col("end") - 1) / BIN))).alias("bin")
    finds = exact.select("row", bins, F.col("start").alias("from"), F.col("end").alias("to"))
    met = loose.select("row", "start", "end", bins).join(finds, ["row", "bin"]).where("from < end AND to > start").select("row", "start", "end", F.lit(1).alias("good")).distinct()
    loose = saved(loose.join(met, ["row", "start", "end"], "left").select(*loose.columns, F.coalesce("good", F.lit(0)).alias("good")), "personal-data-judged")
    added = judged(loose).where("good = 0").select("row", "kind", "start", "end", F.lit(False).alias("exact"))

    spans = exact.withColumn("exact", F.lit(True)).unionByName(added).groupBy("row").agg(F.sort_array(F.collect_list(F.struct("kind", "start", "end", "exact"))).alias("spans"))
    none = F.array().cast("array<struct<kind:int,start:int,end:int,exact:boolean>>")
    return rows.select("row", "doc_id", "text_key").join(spans, "row", "left").select("doc_id", "text_key", F.coalesce("spans", none).alias("spans"))


def report_personal_data(docs: DataFrame) -> DataFrame:
    """Counts and places of personal data, a row per input row.

    ``doc_id``; ``n_email, n_ip, n_card, n_phone``, the finds in exact formats;
    ``base_sha256``, a digest of these; ``spans``, all finds.  Finds are written
    ``kind:start:end`` in code points, end exclusive, joined by commas.
    """
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
    exact = F.filter("spans", lambda s: s["exact"])
    kinds = F.transform(exact, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, n))).cast("long").alias(f"n_{kind}") for n, kind in enumerate(KINDS)]
    return personal_spans(docs).select("doc_id", *counts, F.sha2(listed(exact), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each find replaced by its kind in brackets; of overlapping finds, the first names the gap."""
    marks = F.array(*(F.lit(f"[{kind.upper()}]") for kind in KINDS))
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def cut(so_far: Column, s: Column) -> Column:
        clear = F.concat(so_far["out"], F.substring(text, so_far["at"] + 1, s["start"] - so_far["at"]), F.get(marks, s["kind"]))
        return F.struct(F.greatest(so_far["at"], s["end"]).alias("at"), F.when(s["start"] >= so_far["at"], clear).otherwise(so_far["out"]).alias("out"))

    return F.aggregate(ordered, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data taken out of ``text``; all rows and columns stay.

    ``n_chars``, if there is such a column, is the new length.
    """
    key, spans = free_name(docs, "text_key"), free_name(docs, "spans")
    # Few texts have a region that can hold a find; only these are shuffled to meet their spans.
    eligible = F.coalesce(F.contains("text", F.lit("@")) | F.col("text").rlike(NUMBER_REGION), F.lit(False))
    searched = docs.where(eligible)
    finds = personal_spans(searched).where(F.size("spans") > 0).select(F.col("text_key").alias(key), F.col("spans").alias(spans)).dropDuplicates([key])
    joined = searched.withColumn(key, F.xxhash64("doc_id", "text")).join(finds, key, "left")
    clean = joined.withColumn("text", F.when(F.col(spans).isNull(), F.col("text")).otherwise(redacted(F.col("text"), F.col(spans))))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.when(F.col(spans).isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return clean.select(*docs.columns).union(docs.where(~eligible))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the ``documents`` table."""
    return report_personal_data(read_table(spark, folder, "documents"))
