"""Mixing sources to target weights by a low-discrepancy schedule of equal blocks."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.common import checkpointed, with_running_start

#: Rows of a source, or slots of the schedule, that one task puts in order.
SECTION_ROWS = 50_000


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_repeats: float) -> DataFrame:
    """Words each source is to give: ``source``, ``source_size``, ``target``.

    Sources in code-point order (null last) take the weights in turn, those
    without words too, and the others divide ``share`` times all words. No target passes ``max_repeats`` times its
    source; what is over goes to the others by weight, until none is above.
    Sources are sorted by how soon they fill, so one running sum finds the level
    at which the rest share. The table has one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    capped = totals.withColumn("weight", weight).where("source_size > 0").withColumn("most", F.col("source_size") * float(max_repeats))
    fill = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(1))
    level = (
        (F.sum("source_size").over(everything) * float(share)
         - F.coalesce(F.sum("most").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        / F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    )
    capped = capped.withColumn("level", level).withColumn("full", F.col("most") <= F.col("level") * F.col("weight"))
    shared = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    return capped.select("source", "source_size", F.when(F.col("full"), F.col("most"))
                         .otherwise(F.col("weight") * shared).alias("target"))


def golden_step(n: int, tries: int = 200) -> int:
    """A step prime to ``n``, near ``n`` divided by the golden ratio, that spreads its multiples evenly.

    Multiples of a fraction are spread the better the smaller the quotients of
    its continued fraction are, so of the nearest steps the one with the
    smallest largest quotient is taken.
    """
    def largest_quotient(step: int) -> int:
        a, b, largest = n, step, 0
        while b:
            largest, a, b = max(largest, a // b), b, a % b
        return largest if a == 1 else n + 1

    near = round(n * (math.sqrt(5) - 1) / 2)
    steps = range(max(1, near - tries), min(n, near + tries) + 1)
    return min(steps, key=lambda step: (largest_quotient(step), abs(step - near)))


def schedule(blocks: DataFrame, n: int) -> DataFrame:
    """Order of the sources' blocks: ``source_no``, ``block`` and ``position`` from 0.

    ``blocks`` has ``source_no``, ``first_cell`` and ``n_blocks``: the cumulative
    weights as whole cells, ``n`` in all. Position i of the mix maps to cell
    ``i * step mod n`` with a golden-ratio step, which visits each cell once and
    spreads every source evenly. Each source's positions are ranked, and its
    k-th position takes its k-th block.
    """
    back = pow(golden_step(n), -1, n) if n > 1 else 0
    chunks = blocks.select(
        "source_no", "first_cell", "n_blocks",
        F.explode(F.expr(f"sequence(0L, (n_blocks - 1) div {SECTION_ROWS})")).alias("chunk"),
    ).repartition("source_no", "chunk")
    cells = chunks.select("source_no", F.explode(F.expr(
        f"sequence(first_cell + chunk * {SECTION_ROWS}, "
        f"first_cell + least(n_blocks, (chunk + 1) * {SECTION_ROWS}) - 1)")).alias("cell"))
    slots = checkpointed(cells.select("source_no", F.expr(
        f"cast(cast(cell as decimal(19,0)) * cast({back} as decimal(19,0)) % {max(n, 1)} as bigint)"
    ).alias("position")))
    return with_running_start(slots, "source_no", F.expr(f"position div {SECTION_ROWS}"), ["position"],
                              F.lit(1), "block")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_repeats: int = 2,
                block_words: int = 4096) -> tuple[DataFrame, DataFrame]:
    """The mix, and every document with its place in its source.

    A source's documents are shuffled by a hash of their id and laid end to end;
    after the last one they start again, up to ``max_repeats`` times. The stream
    is cut at the source's target into blocks of ``block_words`` words (the last
    one shorter), which :func:`schedule` puts in order.

    Returns ``(mix, docs)``. ``mix`` has a row for each piece of a document in a
    block: ``position`` of the block, ``source_no``, ``start`` (the document's
    place in its source), ``repeat``, ``from_word`` and ``n_words``. ``docs`` has
    ``doc_id``, ``size``, ``source_no``, ``start``, ``source_size`` and ``target``.

    Null and empty texts have size 0 and no piece; a source without words has
    target 0. A null source is a source. Repeated rows count as separate
    documents; those with the same id and size are interchangeable. An empty
    table gives an empty mix. Reruns give the same mix.
    """
    sizes = checkpointed(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"),
                                     word_count(F.col(text_col)).alias("size"))
                         .withColumn("shuffled", F.xxhash64(F.lit("mix"), "doc_id")))
    targets = source_targets(sizes, weights, share, max_repeats).withColumn(
        "goal", F.round("target").cast("long"))
    by_source = Window.orderBy(F.col("source").asc_nulls_last())
    n_blocks = F.expr(f"cast(ceil(goal / {float(block_words)}) as bigint)")
    targets = checkpointed(
        targets.withColumn("source_no", F.row_number().over(by_source)).withColumn("n_blocks", n_blocks)
        .withColumn("first_cell", F.coalesce(
            F.sum("n_blocks").over(by_source.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    rows, n = sizes.count(), targets.agg(F.sum("n_blocks")).first()[0] or 0
    bits = max(0, math.ceil(math.log2(max(1, rows / SECTION_ROWS))))
    section = F.shiftright(F.col("shuffled"), 63 - bits)
    sized = sizes.join(targets.withColumnRenamed("source", "_source"),
                       F.col("source").eqNullSafe(F.col("_source")), "left")
    placed = checkpointed(with_running_start(
        checkpointed(sized.select("doc_id", "size", "shuffled", "source_no", "source_size", "target", "goal")),
        "source_no", section, ["shuffled", "doc_id", "size"], F.col("size"), "start"))
    repeats = placed.where("size > 0").withColumn(
        "repeat", F.explode(F.sequence(F.lit(0), F.lit(math.ceil(max_repeats) - 1))))
    repeats = repeats.withColumn("low", F.expr("repeat * source_size + start")).withColumn(
        "high", F.expr("least(repeat * source_size + start + size, goal)")).where("low < high")
    pieces = repeats.withColumn(
        "block", F.explode(F.expr(f"sequence(low div {block_words}, (high - 1) div {block_words})")))
    begin = F.greatest("low", F.col("block") * block_words)
    pieces = pieces.select(
        "source_no", "block", "start", "repeat", (begin - F.col("low")).alias("from_word"),
        (F.least("high", (F.col("block") + 1) * block_words) - begin).alias("n_words"))
    mix = pieces.join(schedule(targets.where("n_blocks > 0"), n), ["source_no", "block"])
    return (mix.select("position", "source_no", "start", "repeat", "from_word", "n_words"),
            placed.select("doc_id", "size", "source_no", "start", "source_size", "target"))


def words_taken(docs: DataFrame, **options) -> DataFrame:
    """Per document, the words that :func:`mix_sources` takes of it, repeats counted.

    Returns ``doc_id``, ``size``, ``source_size``, ``target`` (its source's),
    ``taken`` and ``position``, the first block of the mix that holds some of its
    words (null for none).
    """
    mix, placed = mix_sources(docs, **options)
    taken = mix.groupBy("source_no", "start").agg(F.sum("n_words").alias("taken"), F.min("position").alias("position"))
    with_words = placed.where("size > 0").join(taken, ["source_no", "start"], "left")
    return with_words.unionByName(placed.where("size = 0"), allowMissingColumns=True).select(
        "doc_id", "size", F.coalesce("source_size", F.lit(0)).cast("long").alias("source_size"),
        F.coalesce("target", F.lit(0.0)).alias("target"), F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "position")


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_blocks: int = 4096,
                    **options) -> DataFrame:
    """The documents that a mix takes, once for each time, with the columns of ``docs`` and in the order of the mix.

    Where the mix takes only the first words of a document, the text has only
    those, with single spaces. ``n_chars``, if there is one, follows the text.
    Documents without words are in no mix. Each partition holds the next
    ``part_blocks`` blocks, in order; a document in several blocks stands where it
    begins.
    """
    mix, placed = mix_sources(docs, id_col=id_col, text_col=text_col, **options)
    taken = checkpointed(mix.groupBy("source_no", "start", "repeat").agg(
        F.sum("n_words").alias("_taken"), F.min_by("position", "from_word").alias("_position")))
    last = taken.agg(F.max("_position")).first()[0] or 0
    taken = placed.where("size > 0").join(taken, ["source_no", "start"]).groupBy(
        F.col("doc_id").alias("_id"), F.col("size").alias("_size"), F.col("repeat").alias("_repeat")).agg(
        F.max("_taken").alias("_taken"), F.min("_position").alias("_position"))
    times = docs.join(taken, F.col(id_col).eqNullSafe(F.col("_id")) & (word_count(F.col(text_col)) == F.col("_size")))
    words = F.filter(F.split(text_col, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    text = F.when(F.col("_taken") >= F.col("_size"), F.col(text_col)).otherwise(
        F.array_join(F.slice(words, F.lit(1), F.col("_taken").cast("int")), " "))
    out = times.withColumn(text_col, text)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length(text_col).cast(docs.schema["n_chars"].dataType))
    part = (F.col("_position") / part_blocks).cast("int")
    return out.repartitionById(last // part_blocks + 1, part).sortWithinPartitions("_position", F.xxhash64("_id")).select(*docs.columns)
