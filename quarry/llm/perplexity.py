"""Quality classifier: perplexity under a Kneser-Ney character model of trusted text, and windows typical of toxic text."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.common import checkpointed

ORDER = 4
#: A symbol takes 12 bits of a gram's code; 0 is no symbol, so shorter grams have smaller codes.
BITS = 12
SYMBOLS = (1 << BITS) - 1
#: Characters coded at once.
CHUNK = 1 << 21
#: Characters over which a text's likeness to toxic text is summed: an insult or two.
WINDOW = 12


def coded_grams(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For blocks of whole texts: text numbers, where each text's codes begin, and the codes.

    Every character has one code, of itself and the characters before it (new
    lines before a text's start). A long text comes in several parts.
    """
    parts, size = [], 0
    for number, text in enumerate(texts):
        for low in range(0, len(text or ""), CHUNK):
            before = text[max(0, low - ORDER + 1):low].rjust(ORDER - 1, "\n")
            parts.append((number, before + text[low:low + CHUNK]))
            size += len(parts[-1][1])
            if size >= CHUNK:
                yield _codes(parts)
                parts, size = [], 0
    if parts:
        yield _codes(parts)


def _codes(parts: list[tuple[int, str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    points = np.frombuffer("".join(p for _, p in parts).encode("utf-32-le", "surrogatepass"), np.uint32)
    half = (SYMBOLS + 1) // 2
    symbols = np.where(points < SYMBOLS, points + 1, half + points % half).astype(np.int64)
    codes = np.zeros(len(symbols) - ORDER + 1, np.int64)
    for i in range(ORDER):
        codes = codes << BITS | symbols[i:i + len(codes)]
    lengths = np.array([len(p) for _, p in parts])
    own = np.ones(len(codes), bool)
    for i in range(1, ORDER):
        own[np.cumsum(lengths)[:-1] - i] = False
    begins = np.cumsum(lengths - ORDER + 1) - (lengths - ORDER + 1)
    return np.array([n for n, _ in parts]), begins, codes[own]


def count_grams(texts: DataFrame) -> DataFrame:
    """``code``, ``n`` and, for each flag beside ``text``, such as ``train``, ``n_train``: those in rows that have it."""
    flags = [c for c in texts.columns if c != "text"]

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for held, part in frame.groupby(flags):
                for _, _, codes in coded_grams(part.text):
                    code, n = np.unique(codes, return_counts=True)
                    yield pd.DataFrame({"code": code, "n": n} | {f"n_{f}": n * bool(h) for f, h in zip(flags, held)})

    names = ["n", *[f"n_{f}" for f in flags]]
    counted = texts.mapInPandas(count, ", ".join(f"{c} long" for c in ["code", *names]))
    return counted.groupBy("code").agg(*[F.sum(c).alias(c) for c in names])


def _discounts(ones: int, twos: int, threes: int, fours: int) -> list[float]:
    """What to take off counts of one, two, and three or more."""
    if not ones or not twos:
        return [0.5, 0.75, 0.9]
    y = ones / (ones + 2 * twos)
    found = [1 - 2 * y * twos / ones, 2 - 3 * y * threes / twos, 3 - 4 * y * fours / max(1, threes)]
    return [min(max(d, 0.1), i + 0.9) for i, d in enumerate(found)]


def gram_probabilities(grams: DataFrame, counts: tuple[str, ...] = ("n_train",)) -> DataFrame:
    """``code``, ``n`` and ``logp`` for each gram of the corpus, by interpolated modified Kneser-Ney.

    ``grams`` is what :func:`count_grams` returns, and ``counts`` its columns for
    the texts to model. With a second one, ``ratio`` tells how much likelier, as a
    log, each gram is in that text; without such text no gram is likelier.

    The longest grams count how often they stand in a text, shorter ones after how
    many different characters. From the shortest up, each level adds its
    discounted share to what the context leaves to the level below. All models go
    through the same shuffles, and a context has at most ``SYMBOLS`` grams.
    """
    names = [f"c{i}" for i in range(len(counts))]
    levels = [grams.select("code", "n", *[F.col(c).alias(name) for c, name in zip(counts, names)])]
    for k in range(ORDER - 1, 0, -1):
        levels.append(levels[-1].groupBy(F.col("code").bitwiseAND((1 << BITS * k) - 1).alias("code"))
                      .agg(F.sum("n").alias("n"), *[F.count_if(F.col(name) > 0).alias(name) for name in names]))
    shorter = reduce(DataFrame.unionByName, [level.withColumn("k", F.lit(ORDER - i)) for i, level in enumerate(levels) if i])
    shorter = checkpointed(shorter)
    seen = shorter.unionByName(levels[0].withColumn("k", F.lit(ORDER))).groupBy("k").agg(
        *[F.count_if(F.col(name) == i).alias(f"{name}_{i}") for name in names for i in (1, 2, 3, 4)],
        *[F.count_if(F.col(name) > 0).alias(f"{name}_any") for name in names]).collect()

    result, seen = None, [r.asDict() for r in seen]
    for k in range(1, ORDER + 1):
        level = levels[0] if k == ORDER else shorter.where(F.col("k") == k).drop("k")
        if result is None:
            level = level.withColumns({f"rest{i}": F.lit(1 / SYMBOLS) for i in range(len(names))})
        else:
            level = level.withColumn("short", F.col("code").bitwiseAND((1 << BITS * (k - 1)) - 1)).join(result, "short")
        found = next((r for r in seen if r["k"] == k), {})
        context = Window.partitionBy(F.shiftright("code", BITS))
        probabilities = []
        for i, name in enumerate(names):
            discounts = F.array(*map(F.lit, _discounts(*[found.get(f"{name}_{j}", 0) for j in (1, 2, 3, 4)])))
            take = F.when(F.col(name) > 0, F.element_at(discounts, F.least(F.col(name), F.lit(3)).cast("int"))).otherwise(0.0)
            total, free = F.sum(name).over(context), F.sum(take).over(context)
            share = F.when(total > 0, (F.col(name) - take + free * F.col(f"rest{i}")) / total)
            probabilities.append(F.coalesce(share, F.col(f"rest{i}")).alias(f"rest{i}"))
        result = level.select(F.col("code").alias("short"), *(["n"] if k == ORDER else []), *probabilities)
    result = result.withColumnRenamed("short", "code").withColumn("logp", F.log("rest0"))
    if len(names) == 1:
        return result.select("code", "n", "logp")
    any_text = any(r["c1_any"] for r in seen)
    return result.select("code", "n", "logp", (F.log("rest1") - F.col("logp") if any_text else F.lit(0.0)).alias("ratio"))


def _frequent(grams: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes, log probabilities and ratios of the grams above the lowest count that at most ``most`` reach."""
    power = F.floor(F.log2("n")).cast("int").alias("power")
    above, least = 0, 64
    for power, n in sorted(map(tuple, grams.groupBy(power).count().collect()), reverse=True):
        above += n
        if above > most:
            break
        least = power
    table = grams.where(F.col("n") >= float(2 ** least)).select(
        "code", F.col("logp").cast("float"), F.col("ratio").cast("float")).toPandas()
    table = table.sort_values("code")
    return table.code.to_numpy(np.int64), table.logp.to_numpy(np.float32), table.ratio.to_numpy(np.float32)


def _window_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each place, the sum of the last ``WINDOW`` values up to it, from its text's start at the earliest."""
    sums = np.append(0, np.cumsum(values))
    return sums[1:] - sums[np.maximum(np.arange(len(values)) - WINDOW + 1, starts)]


def score_texts(docs: DataFrame, grams: DataFrame, most_frequent: int = 1_000_000) -> DataFrame:
    """``docs`` (with ``text``) without the text, but with ``n_chars``, its ``surprise`` in nats and its ``toxicity``.

    The toxicity is the largest sum of ``ratio`` (0 if ``grams`` has none) over
    ``WINDOW`` characters in a row; a text without characters has none. The
    ``most_frequent`` grams at most are sent to every task. Characters of all
    other grams find theirs by a join on the code, and so do the windows that
    hold such characters.
    """
    if "ratio" not in grams.columns:
        grams = grams.withColumn("ratio", F.lit(0.0))
    codes, logs, ratios = _frequent(grams, most_frequent)
    kept = [c for c in docs.columns if c != "text"]

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            total, n, worst = np.zeros(len(frame)), np.zeros(len(frame), np.int64), np.full(len(frame), -np.inf)
            rest = [([], [], []) for _ in range(len(frame))]
            # The end of the text before, which may go on: its number, codes, ratios, and what is missing or was sent.
            last, tail = -1, (np.zeros(0, np.int64), np.zeros(0), np.zeros(0, bool), np.zeros(0, bool))
            for numbers, begins, found in coded_grams(frame.text):
                at = np.minimum(np.searchsorted(codes, found), max(0, len(codes) - 1))
                known = codes[at] == found if len(codes) else np.zeros(len(found), bool)
                np.add.at(total, numbers, np.add.reduceat(
                    np.where(known, logs[at] if len(codes) else 0, 0).astype(np.float64), begins))
                ratio = np.where(known, ratios[at] if len(codes) else 0, 0).astype(np.float64)
                before = len(tail[0]) if numbers[0] == last else 0
                found, ratio, missing, sent = (np.append(t[:before], x) for t, x in zip(
                    tail, (found, ratio, ~known, np.zeros(len(found), bool))))
                starts = np.append(0, begins[1:] + before)
                ends = np.append(starts[1:], len(found))
                start = np.repeat(starts, ends - starts)
                sums = _window_sums(ratio, start)
                if missing.any():
                    open_ = _window_sums(missing, start) > 0
                    open_[:before] = False
                    sums[open_] = -np.inf
                    # A character is needed if a window that holds it is open.
                    needed = _window_sums(open_[::-1], np.repeat(len(found) - ends, ends - starts)[::-1])[::-1] > 0
                    for i in np.flatnonzero([needed[a:b].any() for a, b in zip(starts, ends)]):
                        send = starts[i] + np.flatnonzero((needed & ~sent)[starts[i]:ends[i]])
                        places = send - starts[i] + n[numbers[i]] - (before if i == 0 else 0)
                        for column, values in zip(rest[numbers[i]], (places, np.where(missing, found, 0)[send], ratio[send])):
                            column.append(values)
                    sent |= needed
                sums[:before] = -np.inf
                np.maximum.at(worst, numbers, np.maximum.reduceat(sums, starts))
                np.add.at(n, numbers, ends - starts - np.append(before, np.zeros(len(starts) - 1, int)))
                last, low = numbers[-1], max(starts[-1], len(found) - WINDOW + 1)
                tail = found[low:], ratio[low:], missing[low:], sent[low:]
            places, others, near = ([np.concatenate(r[i]) if r[i] else [] for r in rest] for i in range(3))
            yield frame[kept].assign(n_chars=n, known=total, worst=worst, place=places, code=others, ratio=near)

    schema = docs.select(*kept).schema.simpleString()[7:-1].replace(":", " ")
    scored = docs.mapInPandas(score, schema + ", n_chars long, known double, worst double, "
                              "place array<long>, code array<long>, ratio array<double>")
    scored = checkpointed(scored.withColumn("row", F.monotonically_increasing_id()))
    near = scored.select("row", F.inline(F.arrays_zip("place", "code", "ratio")))
    joined = near.where("code > 0").select("row", "place", "code").join(grams, "code").select(
        "row", "place", "logp", "ratio", F.lit(True).alias("joined"))
    joined = joined.unionByName(near.where("code = 0").select(
        "row", "place", F.lit(0.0).alias("logp"), "ratio", F.lit(False).alias("joined")))
    window = Window.partitionBy("row").orderBy("place").rangeBetween(1 - WINDOW, 0)
    joined = (joined.select("row", "logp", F.when(F.max("joined").over(window), F.sum("ratio").over(window)).alias("sum"))
              .groupBy("row").agg(F.sum("logp").alias("joined"), F.max("sum").alias("sum")))
    return scored.join(joined, "row", "left").select(
        *kept, "n_chars", (-F.col("known") - F.coalesce("joined", F.lit(0.0))).alias("surprise"),
        F.when(F.col("n_chars") > 0, F.greatest("worst", "sum")).alias("toxicity"))


def classify_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     lang_col: str = "lang", quantile: float = 0.98,
                     least_docs: int = 30, prior_chars: int = 200, toxic_quantile: float = 0.995) -> DataFrame:
    """Perplexity of each document, and whether it is usual for its language and free of toxic passages.

    Trusted documents are those that ``labels`` (``doc_id``, ``quality``,
    ``toxic``) calls good and not toxic. The model counts four fifths of them;
    the rest set each language's threshold, the ``quantile`` of their
    perplexities plus three standard errors. That closes in on the quantile as
    documents grow in number, since words repeated over and over are only a
    little stranger than prose. Languages with fewer than ``least_docs`` of
    those use the threshold of all. A document's perplexity is that of its
    characters and of ``prior_chars`` more with its language's mean, so a few odd
    characters don't condemn a short text.

    A second model counts the documents that ``labels`` calls toxic. A few
    insults vanish in the mean of a text, so its worst ``WINDOW`` characters
    decide: no more than the ``toxic_quantile`` of trusted documents may they be
    likelier in toxic text than in trusted text.

    Returns ``doc_id``, ``lang``, ``n_chars``, ``perplexity``, ``threshold`` and
    ``kept``. Null and empty texts have no characters and are kept, as is
    everything when no text is trusted. A null language is a language. Repeated
    rows are judged alike; an empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(lang_col).cast("string").alias("lang"),
                        F.col(text_col).alias("text"))
    marks = labels.groupBy("doc_id").agg(F.min((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("trusted"),
                                         F.max(F.col("toxic") == 1).alias("toxic"))
    good = marks.where("trusted").select("doc_id", "trusted")
    held_out = F.pmod(F.xxhash64(F.lit("held out"), "doc_id"), F.lit(5)) == 0
    train = F.coalesce("trusted", F.lit(False)) & ~held_out
    # Labels grow with the documents, so texts always meet them by a shuffle, whatever their number.
    labelled = texts.join(marks.hint("shuffle_hash"), "doc_id", "left")
    toxic = F.coalesce("toxic", F.lit(False))
    grams = checkpointed(count_grams(labelled.select("text", train.alias("train"), toxic.alias("toxic"))))
    scored = score_texts(texts, checkpointed(gram_probabilities(grams, ("n_train", "n_toxic"))))
    scored = scored.join(good, "doc_id", "left").withColumn("trusted", F.coalesce("trusted", F.lit(False)))

    mean = F.sum("surprise") / F.sum("n_chars")
    calibration = scored.where(F.col("trusted") & held_out & (F.col("n_chars") > 0))
    means = calibration.groupBy("lang").agg(mean.alias("mean"), F.count(F.lit(1)).alias("n_docs"))
    overall = calibration.agg(mean.alias("overall"))

    def with_perplexity(rows: DataFrame) -> DataFrame:
        usual = F.when(F.col("n_docs") >= least_docs, F.col("mean")).otherwise(F.col("overall"))
        per_char: Column = (F.col("surprise") + prior_chars * usual) / (F.col("n_chars") + prior_chars)
        return (rows.join(means.withColumnRenamed("lang", "_lang"), F.col("lang").eqNullSafe(F.col("_lang")), "left")
                .join(F.broadcast(overall)).withColumn("perplexity", F.exp(per_char)))

    judged = checkpointed(with_perplexity(scored))
    # Three standard errors of a normal distribution's quantile, in standard deviations of one document.
    bell = NormalDist()
    error = 3 * math.sqrt(quantile * (1 - quantile)) / bell.pdf(bell.inv_cdf(quantile))
    at = (F.percentile_approx("perplexity", quantile, 100_000)
          + error * F.stddev_pop("perplexity") / F.sqrt(F.count("perplexity")))
    toxic_at = F.percentile_approx("toxicity", toxic_quantile, 100_000)
    usable = judged.where(F.col("trusted") & held_out & (F.col("n_chars") > 0))
    by_lang = usable.groupBy(F.col("lang").alias("_of")).agg(at.alias("own"), toxic_at.alias("toxic_own"))
    enough = F.col("n_docs") >= least_docs
    threshold = F.when(enough, F.col("own")).otherwise(F.col("common"))
    most_toxic = F.when(enough, F.col("toxic_own")).otherwise(F.col("toxic_common"))
    usual = (F.col("perplexity") <= F.col("threshold")) & (F.col("toxicity") <= most_toxic)
    return (
        judged.join(by_lang, F.col("lang").eqNullSafe(F.col("_of")), "left")
        .join(F.broadcast(usable.agg(at.alias("common"), toxic_at.alias("toxic_common")))).withColumn("threshold", threshold)
        .select("doc_id", "lang", "n_chars", "perplexity", "threshold",
                ((F.col("n_chars") == 0) | F.coalesce(usual, F.lit(True))).alias("kept"))
    )
