"""Mixing sources to target weights, by budgets handed down a tree.

The tree's levels are a domain, a language and a source.  A token budget is
split at each node by its children's weights.  A child that cannot use its
share leaves the rest to its siblings, and only what none of them can use goes
to the branches of the nodes above.  Each source then gives whole epochs of its
documents and, of one more, the first documents in a seeded order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorwatch.llm.frames import free_name, saved
from sensorwatch.sources.tables import read_table

LEVELS = ("domain", "language", "source")
#: Steps in which a source's seeded order is summed up before the last one is sorted.
ORDER_STEPS = 4096


def text_tokens(text: Column) -> Column:
    """Tokens of a text, estimated as one for each four bytes."""
    return F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4)


def handed_down(children: DataFrame, parents: DataFrame, parent: list[str], name: str) -> DataFrame:
    """Splits each parent's ``budget`` among its children by ``weight``, none above its ``capacity``.

    Every child gets the same budget for a unit of weight, or all it can use.
    With the children in the order in which they fill up, that rate is the
    largest of those which hold if only the earlier ones are full.
    """
    order = Window.partitionBy(*parent).orderBy(F.col("capacity") / F.col("weight"), name)
    full = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    rates = children.join(parents, parent).withColumn("rate", (F.col("budget") - full) / weight)
    rate = F.max("rate").over(Window.partitionBy(*parent))
    return rates.withColumn("budget", F.least("capacity", rate * F.col("weight")))


def source_budgets(supply: DataFrame, weights: dict[str, dict[str, float]], budget: Column, most_epochs: int) -> DataFrame:
    """The token budget of every source: ``domain, language, source, tokens, budget``.

    ``supply`` has the tokens of each source; ``weights`` has, by level, the
    weight of names among their siblings, 1 where it has none.  Names of weight
    0 get nothing.
    """
    weighed = supply.where("tokens > 0").withColumn("corpus", F.lit(0))
    for level in LEVELS:
        weight = F.lit(1.0)
        for name, value in weights.get(level, {}).items():
            weight = F.when(F.col(level) == name, float(value)).otherwise(weight)
        weighed = weighed.withColumn(f"{level}_weight", weight).where(F.col(f"{level}_weight") > 0)
    usable = F.sum("tokens") * float(most_epochs)
    plan = weighed.groupBy("corpus").agg(F.least(budget, usable).cast("double").alias("budget"))
    path = ["corpus"]
    for level in LEVELS:
        children = weighed.groupBy(*path, level).agg(usable.alias("capacity"), F.sum("tokens").alias("tokens"), F.first(f"{level}_weight").alias("weight"))
        shares = handed_down(children, plan, path, level)
        path.append(level)
        plan = shares.select(*path, "budget")
    return shares.select(*LEVELS, "tokens", "budget")


def mix_sources(docs: DataFrame, levels: dict[str, Column], weights: dict[str, dict[str, float]], budget: Column, most_epochs: int = 4, seed: int = 0) -> DataFrame:
    """Draws documents so that their tokens follow the target weights.

    ``levels`` gives each document's domain, language and source; nulls count as
    the name "".  ``budget`` is the number of tokens wanted, as an expression
    over the table of sources (so ``sum(tokens)`` is all there is).  Returns the
    chosen rows of ``docs`` with all their columns, as often as epochs hold
    them, numbered from 0 in a new last column (``epoch``, with underscores in
    front if ``docs`` has one).  Equal rows are drawn or left together.
    """
    epoch = free_name(docs, "epoch")
    node = free_name(docs, "node")
    where = F.struct(*(F.coalesce(levels[level].cast("string"), F.lit("")).alias(level) for level in LEVELS))
    sized = saved(docs.select(where.alias("node"), text_tokens(F.col("text")).alias("tokens"), "doc_id", F.xxhash64("text").alias("text_key")).select("node.*", "tokens", "doc_id", "text_key"), "mixing")
    supply = sized.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens"))
    plan = source_budgets(supply, weights, budget, most_epochs).withColumn("epochs", F.floor(F.col("budget") / F.col("tokens") + 1e-9)).withColumn("rest", F.col("budget") - F.col("epochs") * F.col("tokens"))
    plan = plan.select(*LEVELS, "epochs", "rest")

    # The seeded order of the epoch that is cut: first in steps, then within the step of the cut.
    place = F.xxhash64("doc_id", "text_key", F.lit(seed), "epochs")
    placed = sized.join(plan, list(LEVELS)).withColumn("place", place).withColumn("step", F.floor(F.col("place") / F.lit(2.0**64 / ORDER_STEPS)))
    steps = placed.groupBy(*LEVELS, "step").agg(F.sum("tokens").alias("tokens"), F.first("rest").alias("rest"))
    so_far = F.sum("tokens").over(Window.partitionBy(*LEVELS).orderBy("step"))
    cut_step = steps.withColumn("after", so_far).where("after > rest").groupBy(*LEVELS).agg(F.min(F.struct("step", (F.col("after") - F.col("tokens")).alias("before"))).alias("cut")).select(*LEVELS, "cut.*")
    within = placed.join(cut_step, [*LEVELS, "step"]).withColumn("after", F.col("before") + F.sum("tokens").over(Window.partitionBy(*LEVELS).orderBy("place")))
    cuts = within.where("after > rest").groupBy(*LEVELS).agg(F.min("place").alias("cut"))
    plan = saved(plan.join(cuts, list(LEVELS), "left").select(F.struct(*LEVELS).alias(node), "epochs", "cut"), "mixing-plan")

    drawn = docs.withColumn(node, where).join(plan.withColumnsRenamed({"epochs": f"{node}_epochs", "cut": f"{node}_cut"}), node)
    place = F.xxhash64("doc_id", F.xxhash64("text"), F.lit(seed), f"{node}_epochs")
    times = F.col(f"{node}_epochs") + F.when(F.col(f"{node}_cut").isNull() | (place < F.col(f"{node}_cut")), 1).otherwise(0)
    return drawn.where(times > 0).select(*docs.columns, F.explode(F.sequence(F.lit(0).cast("long"), times - 1)).alias(epoch))


#: Target weights of the training mix; names that are not listed have weight 1.
MIX_WEIGHTS = {"domain": {"crawl": 1, "curated": 2}, "language": {"en": 3}}


def mix_corpus(docs: DataFrame) -> DataFrame:
    """Draws as many tokens from ``docs`` as it has, by the weights of the training mix.

    The largest feed, ``src0``, is an open crawl; all others are curated.
    """
    domain = F.when(F.col("source") == "src0", "crawl").otherwise("curated")
    levels = {"domain": domain, "language": F.col("lang"), "source": F.col("source")}
    return mix_sources(docs, levels, MIX_WEIGHTS, F.sum("tokens"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table redrawn to the training mix's target weights."""
    return mix_corpus(read_table(spark, folder, "documents"))
