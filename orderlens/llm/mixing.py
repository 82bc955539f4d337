"""A training mix that draws each source up to a target number of words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.tables import SPACE, WORD, same, saved, with_running_total

# Rounds of the swap-or-not permutation; each halves what is left of the original order.
ROUNDS = 16
# Slots written from one row, so that no array holds a whole source.
SLOTS_PER_ROW = 10_000
# A word with the white space before it; the last one also has what follows it.
SPACED_WORD = r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++(?:[\x20\x09-\x0D]++\z)?"


def word_count(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    marked = F.regexp_replace(F.coalesce(text, F.lit("")), WORD, "\x01")
    return F.length(F.regexp_replace(marked, SPACE, "")).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words to take from each source: ``share`` times all words, split by weight.

    ``sizes`` has ``source`` and ``source_size``. Sources in code-point order, null last, take
    the weights in turn. A target stops at ``most`` times its source's size and the excess goes
    to the others by weight. With sources sorted by how soon they fill up, running sums give
    the level at which the open ones share the rest, so no loop is needed."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sizes.select("*", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                             ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
                           .alias("weight"), (F.col("source_size") * float(most)).alias("cap"))
    filled = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    upto = filled.rowsBetween(Window.unboundedPreceding, -1)
    rest = filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    goal = F.sum("source_size").over(Window.partitionBy()) * float(share)
    levels = weighed.withColumn("level", (goal - F.coalesce(F.sum("cap").over(upto), F.lit(0.0)))
                                / F.sum("weight").over(rest))
    level = F.first(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level")), ignorenulls=True).over(
        filled.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return levels.withColumn("level", level).select(
        "source", "source_size",
        F.least(F.col("cap"), F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target"))


def permuted(index: Column, size: Column, *salt: Column) -> Column:
    """A pseudorandom permutation of 0 .. size-1 by the swap-or-not method: in each round an
    index and its mirror image around a random point trade places if a hash of the pair says so."""
    def swap(at: Column, turn: Column) -> Column:
        mirror = F.pmod(F.shiftright(F.xxhash64(turn, *salt), 1) - at, size)
        return F.when(F.xxhash64(turn, F.greatest(at, mirror), *salt) % 2 == 0, at).otherwise(mirror)

    return F.when(size <= 1, index).otherwise(
        F.aggregate(F.array(*[F.lit(i) for i in range(ROUNDS)]), index.cast("long"), swap))


def draw_slots(targets: DataFrame, block_words: int, shard_slots: int, seed: int) -> DataFrame:
    """The slots of the mix: ``shard``, ``position``, ``source``, ``pass``, ``block``, ``block_start``, ``words``.

    A source's words form blocks of ``block_words``; its last block may be shorter. Slot j of a
    source reads block j of a pseudorandom permutation of its blocks and starts over when all
    were read; the last slot takes only the words still missing, so a source gets its target to
    the word. A permutation of all slots deals them to output shards: the source counts of a
    shard are a multinomial draw, given that the corpus-wide counts meet their targets."""
    size, block = F.col("source_size"), F.lit(block_words)
    wanted = F.round("target").cast("long")
    per_pass = F.ceil(size / block)
    planned = targets.where("source_size > 0").select(
        "source", "source_size", wanted.alias("wanted"), per_pass.alias("per_pass"),
        (F.floor(wanted / size) * per_pass + F.ceil(wanted % size / block)).alias("slots"))
    before = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    planned = planned.select("*", F.coalesce(F.sum("slots").over(before), F.lit(0)).alias("first"),
                             F.sum("slots").over(Window.partitionBy()).alias("all_slots")).where("slots > 0")
    chunks = planned.select("*", F.explode(F.sequence(F.lit(0), F.floor((F.col("slots") - 1) / SLOTS_PER_ROW)))
                            .alias("chunk"))
    # A fixed number of tasks: the few rows here grow into slots for the whole corpus.
    chunks = chunks.repartition(int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions")), "source", "chunk")
    start = F.col("chunk") * SLOTS_PER_ROW
    slots = chunks.select("*", F.explode(F.sequence(start, F.least(start + SLOTS_PER_ROW, F.col("slots")) - 1))
                          .alias("slot"))
    turn, full = F.col("slot") % F.col("per_pass"), F.floor(size / block)
    slots = slots.select(
        "*", F.floor(F.col("slot") / F.col("per_pass")).alias("pass"), turn.alias("turn"),
        F.when(turn < full, permuted(turn, full, F.lit(seed), F.col("source"))).otherwise(turn).alias("block"),
        permuted(F.col("first") + F.col("slot"), F.col("all_slots"), F.lit(seed + 1)).alias("place"))
    left = F.col("wanted") - F.col("pass") * size - F.col("turn") * block
    return slots.select(
        F.floor(F.col("place") / shard_slots).alias("shard"), (F.col("place") % shard_slots).alias("position"),
        "source", "pass", "block", (F.col("block") * block).alias("block_start"),
        F.least(block, size - F.col("block") * block, left).alias("words"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                block_words: int = 256, shard_slots: int = 16_384, seed: int = 7, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source",
                row_col: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Mix the sources of ``docs`` by weight; returns ``(documents, pieces)``.

    ``documents`` has one row per input row: ``row``, the id, ``source``, ``size`` in words,
    ``source_size`` and ``target``. ``row`` is ``row_col`` if that is given, a column without
    repeats or nulls. ``pieces`` lists what the mix reads, in its order ``(shard, position,
    offset)``: words ``from_word`` to ``to_word`` (exclusive) of a ``row`` in one
    ``pass`` over its source. Equal seeds give equal mixes as long as the input has the same rows
    in the same files. Null and empty texts have no words and no pieces; a null source is a
    source of its own; repeated rows count each. An empty table gives no rows."""
    sized = saved(docs.select((F.col(row_col) if row_col else F.monotonically_increasing_id()).alias("_row"), F.col(id_col).alias("_id"),
                              F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")), "sized")
    totals = saved(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                                  weights, share, most), "targets")
    placed = with_running_total(sized, "source", "size", "start", sized.count())
    last = F.col("start") + F.col("size") - 1
    parts = placed.where("size > 0").select(
        F.col("_row").alias("row"), "source", "start", (last + 1).alias("end"),
        F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor(last / block_words))).alias("block"))
    slots = draw_slots(totals, block_words, shard_slots, seed).withColumnsRenamed({"source": "_source", "block": "_block"})
    # Slots grow with the corpus, though Spark takes them for as few as the sources they come from.
    read = parts.join(slots.hint("merge"), same(F.col("source"), F.col("_source")) & (F.col("block") == F.col("_block")))
    begin = F.greatest("start", "block_start")
    end = F.least(F.col("end"), F.col("block_start") + F.col("words"))
    pieces = read.where(begin < end).select("row", "pass", "shard", "position", (begin - F.col("block_start")).alias("offset"),
                                            (begin - F.col("start")).alias("from_word"), (end - F.col("start")).alias("to_word"))
    totals = totals.withColumnRenamed("source", "_source")
    documents = (sized.join(F.broadcast(totals) if totals.count() <= 100_000 else totals,
                            same(F.col("source"), F.col("_source")))
                 .select(F.col("_row").alias("row"), F.col("_id").alias(id_col), "source", "size", "source_size", "target"))
    return documents, pieces


def cut_texts(texts: DataFrame, pieces: DataFrame, row_col: str = "row_id", text_col: str = "text") -> DataFrame:
    """The blocks of the mix: for each of ``pieces`` its ``shard``, ``position`` and ``offset``, its words as
    ``text_col``, their number as ``taken``, and the other columns of ``texts``.

    ``row_col`` of ``texts`` is the ``row`` of the pieces. Words keep the white space around
    them, so the pieces of one pass over a text add up to the text."""
    place = ("shard", "position", "offset")
    read = pieces.groupBy("row").agg(F.collect_list(F.struct(*place, "from_word", "to_word")).alias("_read"))

    def piece(words: Column, r: Column) -> Column:
        held = F.slice(words, (r["from_word"] + 1).cast("int"), (r["to_word"] - r["from_word"]).cast("int"))
        return F.struct(*[r[name].alias(name) for name in place], F.size(held).alias("taken"), F.array_join(held, "").alias("text"))

    # The array of one element binds the words to a name, so that a text is split once for all its pieces.
    cut = F.flatten(F.transform(F.array(F.regexp_extract_all(F.col(text_col), F.lit(SPACED_WORD), F.lit(0))),
                                lambda words: F.transform("_read", lambda r: piece(words, r))))
    others = [name for name in texts.columns if name != text_col]
    blocks = texts.join(read, F.col(row_col) == F.col("row")).select(*others, F.explode(cut).alias("_piece"))
    return blocks.select(*others, *[F.col("_piece")[name].alias(name) for name in (*place, "taken")], F.col("_piece.text").alias(text_col))


def in_shards(blocks: DataFrame) -> DataFrame:
    """The blocks of the mix with each shard in one piece, sorted by ``position`` and ``offset``."""
    return blocks.repartition("shard").sortWithinPartitions("shard", "position", "offset")


def words_taken(documents: DataFrame, blocks: DataFrame, row_col: str = "row_id") -> DataFrame:
    """``documents`` with ``taken``: the words of each row in the ``blocks`` of the mix, repeats
    counted."""
    taken = blocks.groupBy(F.col(row_col).alias("row")).agg(F.sum("taken").alias("taken"))
    return documents.join(taken, "row", "left").withColumn("taken", F.coalesce("taken", F.lit(0)).cast("long"))
