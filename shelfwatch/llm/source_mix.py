"""Mixing sources to target weights by entropy balancing.

Every source gets a target number of words.  Among all ways to choose how often
documents are taken, up to ``MOST`` times, that reach the targets, the one
nearest to taking each document once (by relative entropy) gives a document of
``n`` words the rate ``MOST / (1 + exp(-t * n))``, with one tilt ``t`` for each
source.  The tilts solve a convex problem, by Newton's steps that never cross 0:
from there on they approach the solution from one side.  Documents of one source and length have the same rate,
so the steps run over counts of these.

Rates become whole copies by rounding up or down by chance, the same each time.
What this misses of a source's target is made up for by a few changes, from
long documents to short ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.llm.classes import MAX_SENT, stored
from shelfwatch.operators.ranking import ranked_report
from shelfwatch.session import work_dir

#: Weights of the sources in order, repeating, and the words taken from all together over all that there are.
WEIGHTS, SHARE = (3, 1, 2), 1.5
#: Copies of a document at most; the same bounds a source's target over its words.
MOST = 2
#: A source is settled when it misses its target by no more than one word in so many.
CLOSE = 1e4
MOST_STEPS = 100
#: Documents of one source and length are told apart in blocks of about so many.
BLOCK = 1000

WORD = r"[^\x20\x09-\x0D]+"


def _chance(*of) -> F.Column:
    """A number from 0 to 1 that follows from the values."""
    return F.pmod(F.xxhash64(*of), F.lit(1 << 40)) / F.lit(float(1 << 40))


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE) -> DataFrame:
    """(source, source_size, target, number) from documents' (source, size).

    Sources weigh by their order, null last.  A target above ``MOST`` times the
    source's words stops there; the rest goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    spark = sizes.sparkSession
    ranked = ranked_report(totals, [F.col("source").asc_nulls_last()], work_dir(spark, "sources"), "number")
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("number") - 1) % len(weights) + 1).cast("int"))
    ranked = stored(ranked.withColumn("weight", weight.cast("double")), "sources")
    budget, level, full = share * (ranked.agg(F.sum("source_size")).first()[0] or 0), 0.0, -1
    while True:
        capped = F.col("weight") * level > MOST * F.col("source_size")
        now = ranked.agg(F.count_if(capped).alias("full"), F.sum(F.when(capped, MOST * F.col("source_size"))).alias("used"),
                         F.sum(F.when(~capped, F.col("weight"))).alias("open")).first()
        if now.full == full or not now.open:
            break
        full, level = now.full, (budget - (now.used or 0)) / now.open
    return ranked.select("source", "source_size", "number",
                         F.least(F.col("weight") * level, F.lit(float(MOST)) * F.col("source_size")).alias("target"))


def tilted_rates(groups: DataFrame, targets: DataFrame) -> DataFrame:
    """``groups`` (number, size, n) with the rate that reaches each source's target."""
    full = F.col("target") >= MOST * F.col("source_size")
    words = F.col("n") * F.col("size")
    lengths = groups.groupBy("number").agg((F.sum(words) / F.sum("n")).alias("mean"), (F.sum(words * F.col("size")) / F.sum(words)).alias("typical"))
    share = F.col("target") / (MOST * F.col("source_size"))
    guess = F.log(share / (1 - share)) * F.col("mean") / F.col("typical")
    tilts = stored(targets.join(lengths, "number").select(
        "number", "target", "mean", full.alias("settled"), (F.col("target") > F.col("source_size")).alias("more"),
        F.when(full, F.lit(float("inf"))).otherwise(guess).alias("tilt")), "tilts")
    along = F.col("size") / F.col("mean")
    rate = F.lit(float(MOST)) / (1 + F.exp(-F.col("tilt") * along))
    taken = words * rate
    for _ in range(MOST_STEPS):
        open_ = tilts.where("not settled")
        if open_.isEmpty():
            break
        now = groups.join(open_, "number").groupBy("number").agg(
            F.sum(taken).alias("taken"), F.sum(taken * (1 - rate / MOST) * along).alias("slope"))
        miss = F.col("target") - F.col("taken")
        step = F.col("tilt") + F.coalesce(F.try_divide(miss, F.col("slope")), F.lit(0.0))
        close = F.coalesce(F.abs(miss) <= F.col("target") / CLOSE, F.lit(True))
        tilts = stored(tilts.join(now, "number", "left").select(
            "number", "target", "mean", (F.col("settled") | close).alias("settled"), "more",
            F.when(F.col("settled") | close, F.col("tilt")).when(F.col("more"), F.greatest(step, F.lit(0.0)))
            .otherwise(F.least(step, F.lit(0.0))).alias("tilt")), "tilts")
    return groups.join(tilts, "number").select("number", "size", "n", "target", rate.alias("rate"))


def whole_copies(rated: DataFrame) -> DataFrame:
    """(number, size, n, copies): how many copies are taken of each group's documents together.

    Of each source's lengths between two powers of two, the one with most room
    makes up for what rounding missed, the long ones first.
    """
    most = MOST * F.col("n")
    copies = F.least(most, F.floor(F.col("n") * F.col("rate") + _chance("number", "size"))).cast("long")
    rounded = stored(rated.withColumn("copies", copies), "copies")
    missed = rounded.groupBy("number").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("missed"))
    room = F.when(F.col("missed") > 0, most - F.col("copies")).otherwise(F.col("copies"))
    spare = (rounded.join(missed, "number").withColumn("room", room).where("room > 0")
             .groupBy("number", "missed", F.floor(F.log2("size")).alias("_class"))
             .agg(F.max(F.struct("room", "size")).alias("s"))
             .groupBy("number", "missed").agg(F.sort_array(F.collect_list(F.struct("s.size", "s.room")), asc=False).alias("spare")))
    start = F.struct(F.abs("missed").alias("left"), F.array().cast("array<struct<size:bigint,change:bigint>>").alias("changes"))

    def use(state, group):
        change = F.least(group["room"], F.floor(state["left"] / group["size"] + F.when(group["size"] == 1, 0.5).otherwise(0.0)).cast("long"))
        return F.struct((state["left"] - change * group["size"]).alias("left"),
                        F.concat(state["changes"], F.array(F.struct(group["size"].alias("size"), change.alias("change")))).alias("changes"))

    changes = (spare.select("number", F.signum("missed").cast("long").alias("sign"), F.aggregate("spare", start, use)["changes"].alias("changes"))
               .select("number", "sign", F.inline("changes")).select("number", "size", (F.col("sign") * F.col("change")).alias("change")))
    return (rounded.join(changes, ["number", "size"], "left")
            .select("number", "size", "n", (F.col("copies") + F.coalesce("change", F.lit(0))).alias("copies")))


def mix(docs: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE) -> DataFrame:
    """How often each document is taken: doc_id, source, size, source_size, target, copies and taken (words).

    A document's size is its number of words; null and empty texts have none
    and are never taken.  Documents without a source form one of their own.
    Repeated rows are documents of their own.  An empty table gives no rows.
    Other columns are left out, so their names can't clash.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = stored(docs.select("doc_id", "source", size.alias("size")), "sizes")
    targets = stored(source_targets(sized, weights, share), "targets")
    counted = sized.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n"))
    same = lambda left, right: F.col(f"{left}.source").eqNullSafe(F.col(f"{right}.source"))
    groups = stored(counted.alias("c").join(targets.alias("t"), same("c", "t")).select("number", "c.size", "n"), "groups")
    plan = whole_copies(tilted_rates(groups, targets))
    plan = stored(targets.join(plan, "number", "left")
                  .select("source", "source_size", "target", "number", F.coalesce("size", F.lit(0)).alias("size"), "n", "copies"), "plan")
    empty = targets.select("source", "source_size", "target", "number", F.lit(0).cast("long").alias("size"), F.lit(1).cast("long").alias("n"),
                           F.lit(0).cast("long").alias("copies"))
    plan = plan.where("size > 0").unionByName(empty)
    plan = F.broadcast(plan) if plan.count() <= MAX_SENT else plan
    joined = sized.alias("d").join(plan.alias("p"), same("d", "p") & (F.col("d.size") == F.col("p.size"))).select(
        "doc_id", "d.source", "d.size", "source_size", "target", "number", "n", F.col("copies").alias("of_group"))
    block = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("n") / BLOCK))
    group = Window.partitionBy("number", "size", block)
    place, members = F.row_number().over(group.orderBy(F.xxhash64("doc_id"), "doc_id")), F.count("*").over(group)
    quota = F.rint(F.col("of_group") * F.col("members") / F.col("n")).cast("long")
    placed = joined.where("size > 0").select("*", place.alias("place"), members.alias("members")).withColumn("quota", quota)
    copies = F.floor(F.col("quota") / F.col("members")) + (F.col("place") <= F.col("quota") % F.col("members")).cast("long")
    out = placed.withColumn("copies", copies).unionByName(joined.where("size = 0").withColumn("copies", F.lit(0).cast("long")), allowMissingColumns=True)
    return out.select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE) -> DataFrame:
    """``docs`` with each row as often as the mix takes it; ids must not repeat or be null."""
    copies = mix(docs, weights, share).where("copies > 0").select("doc_id", F.sequence(F.lit(1), "copies").alias("_times"))
    return docs.join(copies.select("doc_id", F.explode("_times")).select("doc_id"), "doc_id").select(*docs.columns)
