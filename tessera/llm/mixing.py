"""Mixing of sources to target weights with a low-discrepancy schedule.

The mixture is a row of slots. Slot ``i`` takes the point ``frac(i / golden ratio)``, and the
source whose stretch of the cumulative weights holds that point fills it, so every stretch of
the mixture is close to the wanted shares. Each source's documents are shuffled into one long
run of words and cut into blocks of equal length; its n-th slot takes its n-th block. A run
that is used up starts again. Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
# A run of slots or documents is numbered in this many pieces, so no source needs one task.
PIECES = 1024
# 2^31 divided by the golden ratio, to the next odd number: an exact step between 0 and 1.
STEP, PERIOD = 1327217885, 2**31


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, repeat: int) -> DataFrame:
    """One row per source with its ``weight``, ``source_size`` and ``target`` number of words.

    Sources by code point, null last, take the ``weights`` in turn and divide ``share`` times
    all words. No target exceeds ``repeat`` times its source; what is left over goes to the
    others by weight. That fixed point is one common factor on the weights of the sources
    below their limit, read off the sources in the order in which they reach it.
    """
    order = F.col("source").asc_nulls_last()
    number = F.row_number().over(Window.orderBy(order)) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (number % len(weights) + 1).cast("int"))
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .select("source", number.alias("source_no"), weight.alias("weight"), "source_size")
               .withColumn("most", F.col("source_size") * float(repeat)))
    everywhere = Window.partitionBy()
    before = Window.orderBy(F.col("most") / F.col("weight"), "source_no").rowsBetween(
        Window.unboundedPreceding, -1)
    spare = share * F.sum("source_size").over(everywhere) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everywhere) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    found = (sources.withColumn("factor", spare / open_weight)
             .withColumn("below", F.col("most") > F.col("factor") * F.col("weight")))
    first = F.min(F.when(F.col("below"), F.struct(F.col("most") / F.col("weight"), "source_no", "factor"))).over(everywhere)
    target = F.when(first.isNull(), F.col("most")).otherwise(
        F.least("most", first["factor"] * F.col("weight")))
    return found.select("source", "source_no", "weight", "source_size", target.alias("target"))


def numbered(rows: DataFrame, key: str, piece: str, order: list[Column | str], step: Column) -> DataFrame:
    """``rows`` with ``start``: the sum of ``step`` over the earlier rows of the same ``key``.

    Sums per piece come first and are added up over the few pieces of a key; within a piece
    the rows are added in ``order``. So a key that holds most rows is spread over its pieces.
    """
    earlier = lambda *by: Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy(key, piece).agg(F.sum(step).alias("_sum"))
               .withColumn("_offset", F.coalesce(F.sum("_sum").over(earlier(key).orderBy(piece)), F.lit(0)))
               .select(key, piece, "_offset"))
    inside = F.coalesce(F.sum(step).over(earlier(key, piece).orderBy(*order)), F.lit(0))
    return (rows.withColumn("_inside", inside).join(offsets, [key, piece])
            .withColumn("start", F.col("_offset") + F.col("_inside")).drop("_offset", "_inside"))


def schedule(spark, targets: DataFrame, block_words: int) -> DataFrame:
    """The slots: ``slot``, ``source_no`` and ``rank`` among the source's slots, from 0.

    The points find their source by an equal cell of a grid over the cumulative weights. A
    source too small to be met by any point gets one slot at the end.
    """
    total = targets.agg(F.sum("target")).first()[0] or 0.0
    if total <= 0:
        return spark.range(0).select(F.col("id").alias("slot"), F.lit(0).alias("source_no"), F.col("id").alias("rank"))
    n_slots, grid = int(total // block_words) + 1, 4096
    upto = F.sum("target").over(Window.orderBy("source_no")) / F.sum("target").over(Window.partitionBy())
    stretches = (targets.where("target > 0").select("source_no", upto.alias("high"))
                 .withColumn("low", F.coalesce(F.lag("high").over(Window.orderBy("source_no")), F.lit(0.0)))
                 .withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * grid), F.floor(F.col("high") * grid)))))
    points = (spark.range(n_slots).withColumnRenamed("id", "slot")
              .withColumn("point", (F.col("slot") % PERIOD * STEP % PERIOD) / F.lit(float(PERIOD)))
              .withColumn("cell", F.floor(F.col("point") * grid)))
    placed = (points.join(stretches, "cell").where("point >= low and point < high")
              .select("slot", "source_no", F.floor(F.col("slot") * PIECES / n_slots).alias("piece")))
    ranked = numbered(placed, "source_no", "piece", ["slot"], F.lit(1)).select(
        "slot", "source_no", F.col("start").alias("rank"))
    missed = (targets.where("target > 0").join(placed, "source_no", "left_anti")
              .select((F.col("source_no") + n_slots).alias("slot"), "source_no", F.lit(0).cast("long").alias("rank")))
    return ranked.unionByName(missed)


def text_key(docs: DataFrame) -> Column:
    """A hash of a document's id and text, by which documents are shuffled."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                repeat: int = 2, block_words: int = 2048) -> tuple[DataFrame, DataFrame]:
    """The mixture of all ``docs``: what each document gives to it, and its parts in order.

    The first table has a row per document: ``doc_id``, ``source``, ``size`` (words),
    ``source_size``, ``target``, ``taken``, the words that the mixture takes from it, repeats
    counted, and ``first_slot``, where the mixture first takes some (null: nowhere). A source's
    documents give its target, rounded to a word. The second table lists the parts: ``slot``,
    ``doc_id``, ``text_key`` (see there), ``size``, ``turn`` (0 for a document's first use),
    ``first_word`` and ``words``.

    A null or empty text has no words and gives none. Null sources form one source. Equal
    rows are kept apart. The result depends on the rows alone, so reruns agree.
    """
    spark = docs.sparkSession
    sizes = materialize(spark, docs.select(
        docs["doc_id"].alias("doc_id"), docs["source"].alias("source"),
        F.coalesce(F.regexp_count(docs["text"], F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        text_key(docs).alias("shuffled")), "mixing-sizes")
    targets = materialize(spark, source_targets(sizes, weights, share, repeat), "mixing-targets")
    slots = materialize(spark, schedule(spark, targets, block_words), "mixing-slots")

    n_slots = slots.groupBy("source_no").agg(F.count("*").alias("n_slots"))
    blocks = (targets.join(n_slots, "source_no", "left").withColumn("goal", F.round("target").cast("long"))
              .withColumn("block", F.greatest(F.lit(1), F.ceil(F.col("goal") / F.coalesce("n_slots", F.lit(1))))))
    known = sizes.join(blocks, sizes["source"].eqNullSafe(blocks["source"])).drop(blocks["source"])
    run = numbered(known.where("size > 0").withColumn("piece", F.shiftrightunsigned("shuffled", 54)),
                   "source_no", "piece", ["shuffled", "doc_id"], F.col("size"))

    turns = run.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(repeat - 1))))
    turns = (turns.withColumn("low", F.col("start") + F.col("turn") * F.col("source_size"))
             .withColumn("high", F.least(F.col("low") + F.col("size"), "goal")).where("high > low"))
    cut = turns.withColumn("rank", F.explode(F.sequence(
        F.floor(F.col("low") / F.col("block")), F.floor((F.col("high") - 1) / F.col("block")))))
    parts = (cut.join(slots, ["source_no", "rank"])
             .withColumn("first", F.greatest("low", F.col("rank") * F.col("block")))
             .withColumn("words", F.least("high", (F.col("rank") + 1) * F.col("block")) - F.col("first")))
    row = ["source_no", "start"]
    taken = parts.groupBy(*row).agg(F.sum("words").alias("taken"), F.min("slot").alias("first_slot"))
    columns = ["doc_id", "source", "size", "source_size", "target"]
    given = run.join(taken, row, "left").select(*columns, F.coalesce("taken", F.lit(0)).alias("taken"), "first_slot")
    empty = known.where("size = 0").select(*columns, F.lit(0).cast("long").alias("taken"),
                                             F.lit(None).cast("long").alias("first_slot"))
    return given.unionByName(empty), parts.select(
        "slot", "doc_id", F.col("shuffled").alias("text_key"), "size", "turn",
        (F.col("first") - F.col("low")).alias("first_word"), "words")


def in_slot_order(docs: DataFrame, parts: DataFrame) -> DataFrame:
    """The documents of a mixture in the order of its slots, with the columns of ``docs``.

    A document is there once for each turn in which the mixture takes at least half of its
    words; equal rows are there together. Any stretch of the result, so any of its files, has
    nearly the sources' shares of the whole.
    """
    turns = (parts.groupBy("text_key", "doc_id", "turn")
             .agg(F.sum("words").alias("words"), F.min("size").alias("size"), F.min("slot").alias("slot"))
             .where("2 * words >= size").drop("words", "size"))
    rows = docs.select(F.struct("*").alias("row"), text_key(docs).alias("row_key"))
    found = rows.join(turns, (F.col("row_key") == F.col("text_key")) & F.col("row.doc_id").eqNullSafe(F.col("doc_id")))
    return found.orderBy("slot", "text_key", "turn").select("row.*")
