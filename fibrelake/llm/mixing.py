"""Mix sources to target weights with hash thresholds instead of sorting.

Each document has a fixed hash. A source contributes whole copies of all its
documents plus one more copy of those whose hash lies below a threshold. The
threshold comes from a histogram of sizes by hash: the bucket in which the
budget runs out is split by the next bits of the hash, and only that bucket,
until it holds a single document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fibrelake.llm.tables import read_documents, stored
from fibrelake.llm.words import WORD_PATTERN

# Hash bits that each refinement looks at; 5 refinements reach 60 bits.
BUCKET_BITS = 12
MAX_COPIES = 2


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float) -> DataFrame:
    """Target of every source: shared by weight, none above ``MAX_COPIES`` times its size.

    ``sizes`` has one row per source. Sources take ``weights`` in turn, in code
    point order with null last. What a full source cannot take is shared again
    by weight. So a source ends at ``level x weight`` or at its limit, and the
    level follows from the sources in the order in which they fill up.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") % len(weights) + 1).cast("int"))
    ranked = (
        sizes.withColumn("source_no", number)
        .withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * float(MAX_COPIES))
    )
    filling = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    everything = Window.partitionBy(F.lit(1))
    level = (F.sum("source_size").over(everything) * share - (F.sum("limit").over(filling) - F.col("limit"))) / (
        F.sum("weight").over(everything) - F.sum("weight").over(filling) + F.col("weight")
    )
    return (
        ranked.withColumn("level", level)
        .withColumn("open", F.col("level") * F.col("weight") < F.col("limit"))
        .withColumn("level", F.min(F.when(F.col("open"), F.struct(F.col("limit") / F.col("weight"), "source_no", "level"))).over(everything)["level"])
        .withColumn("target", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))))
        .select("source", "source_no", "source_size", "target")
    )


def _bucket(level: int) -> Column:
    return F.shiftrightunsigned(F.shiftleft("hash", BUCKET_BITS * level), 64 - BUCKET_BITS).cast("int")


def mix_sources(docs: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5) -> DataFrame:
    """How many words of each document the mix takes, copies counted.

    Returns ``doc_id``, ``size`` in words, ``source_size``, the source's
    ``target`` and ``taken`` (0, 1 or 2 times the size). The total of the
    targets is ``share`` times that of the sizes. A null text has size 0, a null source is a source of its own, and
    rows that repeat an id are taken or left together. Other columns are left
    out.
    """
    sized = stored(
        docs.select(
            "doc_id",
            "source",
            F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)).cast("long").alias("size"),
            F.xxhash64(F.lit("mix"), "doc_id").alias("hash"),
        )
    )
    targets = stored(
        source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share)
    )
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("copies", whole.cast("long")).withColumn(
        "budget", F.col("target") - F.col("copies") * F.col("source_size")
    )
    named = sized.join(
        targets.select(F.col("source").alias("known"), "source_no", "source_size", "target", "copies"),
        F.col("source").eqNullSafe(F.col("known")),
    ).drop("source", "known")
    edge = targets.select("source_no", "budget").where("budget > 0")
    inside, bounds = named.select("source_no", "size", "hash"), []
    for level in range(60 // BUCKET_BITS):
        sums = inside.groupBy("source_no", _bucket(level).alias("bucket")).agg(
            F.sum("size").alias("size"), F.count_distinct("hash").alias("n")
        )
        upto = F.sum("size").over(Window.partitionBy("source_no").orderBy("bucket"))
        edge = stored(
            sums.withColumn("upto", upto)
            .join(edge, "source_no")
            .where((F.col("upto") >= F.col("budget")) & (F.col("upto") - F.col("size") < F.col("budget")))
            .select(
                "source_no",
                F.col("bucket").alias("edge"),
                (F.col("budget") - F.col("upto") + F.col("size")).alias("budget"),
                "size",
                "n",
            )
        )
        bounds.append(edge.select("source_no", F.col("edge").alias(f"edge{level}")))
        if edge.where("n > 1").isEmpty():
            break
        inside = inside.join(edge.select("source_no", "edge"), "source_no").where(_bucket(level) == F.col("edge")).drop("edge")
        edge = edge.select("source_no", "budget")
    last = edge.select("source_no", (F.col("budget") * 2 >= F.col("size")).alias("take_edge"))
    below, on_edge = F.lit(False), F.lit(True)
    for level, bound in enumerate(bounds):
        named = named.join(bound, "source_no", "left")
        below |= on_edge & (_bucket(level) < F.col(f"edge{level}"))
        on_edge &= _bucket(level) == F.col(f"edge{level}")
    more = F.coalesce(below | (on_edge & F.col("take_edge")), F.lit(False))
    return named.join(last, "source_no", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * (F.col("copies") + more.cast("long"))).alias("taken"),
    )


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all sources to their target weights."""
    return mix_sources(read_documents(spark, data_dir))
