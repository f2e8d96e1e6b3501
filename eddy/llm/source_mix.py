"""Mix text sources to target weights on a low-discrepancy schedule.

Every source's documents are put in a shuffled order and cut into blocks of
nearly equal word counts. The mix is a sequence of slots. Slot ``k`` sits at
the fractional part of ``k`` times the golden ratio, and the cumulative weights
divide the unit interval among the sources, so that any stretch of the sequence
holds every source in its share. A source's slots are ranked, and its blocks
fill them in turn, starting over when all are used.

DataFrame functions only. Ranks and positions are counted in chunks with the
totals of earlier chunks added, so no task orders all rows of a large source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.llm.texts import col, table
from eddy.session import stored

GOLDEN = 0.6180339887498949  # fractional part of the golden ratio
BLOCK_WORDS = 1024
CHUNKS = 4096  # of a source's shuffled order; about equal, as the order is a hash
SLOTS_PER_CHUNK = 1 << 16
CELLS = 1024  # of the unit interval, to find a point's source by an equal key


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def first_words(text: Column, count: Column) -> Column:
    """The text up to the end of its word number ``count`` (at least 1), white space kept."""
    pieces = F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    return F.array_join(F.slice(pieces, F.lit(1), count.cast("int")), "")


def source_targets(
    sizes: DataFrame, weights: Sequence[float], share: float, most: float
) -> DataFrame:
    """One row per source: ``source``, ``source_no``, ``source_size``, ``target`` in words.

    Sources take ``weights`` in turn, by code point, null last. Their targets
    add up to ``share`` of all words, but none exceeds ``most`` times its
    source; what that cuts off goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]),
        (F.pmod(F.col("source_no") - 1, F.lit(len(weights))) + 1).cast("int"),
    )
    # In the order of limit per weight, sources reach their limit one after the other.
    rising = Window.orderBy("limit_per_weight", "source_no")
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    rest = rising.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (
        totals.withColumn("source_no", F.row_number().over(by_name))
        .withColumn("weight", weight)
        .withColumn("limit", most * F.col("source_size"))
        .withColumn("limit_per_weight", F.col("limit") / F.col("weight"))
        .withColumn(
            "level",
            (
                share * F.sum("source_size").over(everything)
                - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
            )
            / F.sum("weight").over(rest),
        )
        .withColumn(
            "level",
            # It holds from the first source that stays below its limit, where it is highest.
            F.max(F.when(F.col("level") <= F.col("limit_per_weight"), F.col("level"))).over(everything),
        )
        .select(
            "source",
            "source_no",
            "source_size",
            F.least("limit", F.coalesce(F.col("level") * F.col("weight"), "limit")).alias("target"),
        )
    )


def mix_sources(
    documents: DataFrame,
    *,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 0,
) -> DataFrame:
    """One row per document with what the mix takes of it.

    ``size`` (words), ``source_size``, ``target`` (words the mix wants of its
    source) and ``taken`` (words it takes of the document, each repetition
    counted, at most ``most`` times its size rounded up to whole passes). Null
    texts have no words and are never taken; a null source is a source of its
    own. Ids are unique and not null. Other columns are not read. An empty
    table gives an empty result.
    """
    sizes = stored(
        documents.select(
            col(id_col).alias("id"), col(source_col).alias("source"), word_count(col(text_col)).alias("size")
        )
    )
    targets = stored(source_targets(sizes, weights, share, most))
    known = targets.withColumnRenamed("source", "name")
    sized = sizes.join(known, F.col("source").eqNullSafe(F.col("name"))).drop("name", "source")
    blocks = document_blocks(sized, seed)
    slots = schedule(targets)
    taken = (
        blocks.join(slots, ["source_no", "block"])
        .groupBy("id")
        .agg(F.sum(_covered(F.floor(F.col("block_words") * F.col("part")))).alias("taken"))
    )
    return sized.join(taken, "id", "left").select(
        F.col("id").alias(id_col),
        "size",
        "source_size",
        "target",
        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
    )


def _covered(words: Column) -> Column:
    """Of a piece, the words among the first ``words`` of its block."""
    return F.greatest(F.lit(0), F.least("piece_end", words) - F.col("piece_start"))


def document_blocks(sized: DataFrame, seed: int) -> DataFrame:
    """The pieces of documents in each block of their source's shuffled order.

    ``piece_start`` and ``piece_end`` count words from the start of the block.
    """
    order = F.xxhash64("id", F.lit(seed))
    placed = sized.where("size > 0").withColumn("order", order)
    placed = placed.withColumn("chunk", F.pmod("order", F.lit(CHUNKS)))
    chunks = placed.groupBy("source_no", "chunk").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source_no").orderBy("chunk")
    chunks = chunks.select(
        "source_no", "chunk", (F.sum("words").over(earlier) - F.col("words")).alias("chunk_start")
    )
    within = Window.partitionBy("source_no", "chunk").orderBy("order", "id")
    count, total = _block_count(), F.col("source_size")
    first = F.floor(F.col("start") * count / total)
    last = F.floor((F.col("end") - 1) * count / total)
    return (
        placed.withColumn("end", F.sum("size").over(within))
        .join(chunks, ["source_no", "chunk"])
        .withColumn("end", F.col("end") + F.col("chunk_start"))
        .withColumn("start", F.col("end") - F.col("size"))
        # One block to either side, as rounding can move an edge; empty pieces go.
        .withColumn(
            "block",
            F.explode(F.sequence(F.greatest(first - 1, F.lit(0)), F.least(last + 1, count - 1))),
        )
        .withColumn("block_start", F.floor(F.col("block") * total / count))
        .withColumn("block_words", F.floor((F.col("block") + 1) * total / count) - F.col("block_start"))
        .select(
            "id",
            "source_no",
            "block",
            "block_words",
            F.greatest(F.lit(0), F.col("start") - F.col("block_start")).alias("piece_start"),
            F.least("block_words", F.col("end") - F.col("block_start")).alias("piece_end"),
        )
        .where("piece_end > piece_start")
    )


def _block_count() -> Column:
    return F.greatest(F.lit(1), F.round(F.col("source_size") / BLOCK_WORDS)).cast("long")


def schedule(targets: DataFrame) -> DataFrame:
    """The slots of the mix: ``slot``, ``source_no``, ``block`` and the ``part`` of the block to take.

    Slots keep the order in which the mix is to be read. A source's last slot
    is cut where its target ends; sources that the sequence leaves a few slots
    short of their target get them at its end.
    """
    spark = targets.sparkSession
    needs = targets.where("target > 0").select(
        "source_no",
        _block_count().alias("blocks"),
        (F.col("target") / F.col("source_size") * _block_count()).alias("need"),
    )
    summed = Window.orderBy("source_no")
    needs = needs.withColumn("to", F.sum("need").over(summed) / F.sum("need").over(Window.partitionBy()))
    needs = stored(needs.withColumn("from", F.lag("to", 1, 0.0).over(summed)))
    total = needs.agg(F.sum(F.ceil("need"))).first()[0] or 0
    cells = needs.select(
        "*", F.explode(F.sequence(F.floor(F.col("from") * CELLS), F.floor(F.col("to") * CELLS))).alias("cell")
    )
    slots = (
        spark.range(total)
        .withColumn("point", (F.col("id") + 0.5) * GOLDEN % 1)
        .withColumn("cell", F.floor(F.col("point") * CELLS))
        .withColumn("chunk", F.floor(F.col("id") / SLOTS_PER_CHUNK))
        .join(cells, "cell")
        .where("point >= from and point < to")
        .select(F.col("id").alias("slot"), "chunk", "source_no", "blocks", "need")
    )
    chunks = slots.groupBy("source_no", "chunk").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("source_no").orderBy("chunk")
    chunks = chunks.withColumn("rank_before", F.sum("n").over(earlier) - F.col("n"))
    within = Window.partitionBy("source_no", "chunk").orderBy("slot")
    ranked = slots.join(chunks.drop("n"), ["source_no", "chunk"]).withColumn(
        "rank", F.col("rank_before") + F.row_number().over(within) - 1
    )
    had = chunks.groupBy("source_no").agg(F.sum("n").alias("had"))
    closing = (
        needs.join(had, "source_no", "left")
        .withColumn("had", F.coalesce("had", F.lit(0)))
        .where("had < need")
        .withColumn("rank", F.explode(F.sequence(F.col("had"), F.ceil("need") - 1)))
        .withColumn("slot", total + F.col("rank"))
    )
    columns = ["slot", "source_no", "blocks", "need", "rank"]
    return (
        ranked.select(columns)
        .union(closing.select(columns))
        .where("rank < need")
        .select(
            "slot",
            "source_no",
            (F.col("rank") % F.col("blocks")).alias("block"),
            F.least(F.lit(1.0), F.col("need") - F.col("rank")).alias("part"),
        )
    )


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a mix of the sources takes of every document.

    Sources weigh 5, 2 and 1 in turn and together share one and a half times
    all words, none more than twice its own.
    """
    return mix_sources(table(spark, base_dir, "documents"))
