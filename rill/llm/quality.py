"""Quality rules: repetition measures and a perplexity band for every language.

Perplexity comes from a language model of the whole corpus: runs of six bytes, counted by
Spark and smoothed with modified Kneser-Ney.  The model is a table that grows with the
corpus and is never in one place.  Texts are dealt into blocks; every block lists its
different runs once, gets their probabilities by a join, and keeps them in arrays in the
order of the runs' hashes, where the texts of the block look up all their bytes.

A document fails when it is short or mostly repeated, or when its log perplexity lies
outside the band that its language's documents set.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rill.llm.corpus import WHITE_SPACE, documents, map_texts, stored, utf8

#: Bytes in a run; its code is the bytes as one integer, so at most 7.
ORDER = 6
SYMBOLS = b"#*$%&|<>"
#: Text bytes in one block, about; bytes of a text looked up at a time; and runs counted at a time.
BLOCK_BYTES, SPAN, CHUNK = 48 << 20, 1 << 20, 4 << 20
#: Upper limit of a language's band: distance from the median in interquartile ranges, and in log units at least.
BAND_RANGES, BAND_LEAST = 4.0, 0.05
#: Lower limit, as a share of the median.  Copies of a text make it easier to predict, but not as easy as this.
BAND_LOW = 0.1


def codes(data: bytes) -> np.ndarray:
    """The code of the run that starts at each byte of ``data``."""
    values = np.frombuffer(data, np.uint8).astype(np.int64)
    size = max(0, len(values) - ORDER + 1)
    found = np.zeros(size, np.int64)
    for i in range(ORDER):
        found = (found << 8) | values[i:i + size]
    return found


def _spans(data: bytes) -> list[np.ndarray]:
    return [codes(data[start:start + SPAN + ORDER - 1]) for start in range(0, len(data), SPAN)]


def _blocks(docs: DataFrame, key: str, text: str, lang: str) -> DataFrame:
    """``key`` (id, language and hash of the text), ``block`` and the compressed text of every row."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    body = F.xxhash64(text)
    rows = docs.select(F.struct(F.struct(F.col(key).alias("id"), F.col(lang).cast("string").alias("lang"), body.alias("text")).alias(
        "key"), F.pmod(F.xxhash64(key, text), F.lit(size // BLOCK_BYTES + 1)).alias("block")).alias("place"), F.col(text).alias("body"))

    def pack(texts: pa.Array) -> dict[str, object]:
        data, zstd = utf8(texts), pa.Codec("zstd", compression_level=6)
        return {"size": pa.array(map(len, data), pa.int64()),
                "packed": pa.array([zstd.compress(d, asbytes=True) for d in data], pa.binary())}

    return map_texts(rows, "place", "body", "size bigint, packed binary", pack).select("place.*", "size", "packed")


def _texts(block: pa.Table) -> Iterator[bytes]:
    for packed, size in zip(block["packed"], block["size"], strict=True):
        yield pa.decompress(packed.as_buffer(), size.as_py(), "zstd", asbytes=True) if size.as_py() else b""


def _added(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Runs in ascending order and their counts, from several such lists."""
    runs, counts = (np.concatenate(column) for column in zip(*parts))
    order = np.argsort(runs, kind="stable")
    runs, counts = runs[order], counts[order]
    starts = np.flatnonzero(np.append(True, runs[1:] != runs[:-1])[:len(runs)])
    return runs[starts], np.add.reduceat(counts, starts) if len(starts) else counts


def count_runs(blocks: DataFrame) -> DataFrame:
    """``block, run, n``: how often each run of bytes occurs in the texts of each block."""

    def count(block: pa.Table) -> pa.Table:
        waiting, size = [np.zeros(0, np.int64)], 0
        parts = []
        for data in _texts(block):
            for span in _spans(data):
                waiting.append(span)
                size += len(span)
                if size >= CHUNK:
                    parts.append(np.unique(np.concatenate(waiting), return_counts=True))
                    waiting, size = [], 0
        if waiting:
            parts.append(np.unique(np.concatenate(waiting), return_counts=True))
        runs, counts = _added(parts)
        return pa.table({"block": pa.array(np.full(len(runs), block["block"][0].as_py())), "run": runs, "n": counts})

    return blocks.select("block", "size", "packed").groupBy("block").applyInArrow(count, "block bigint, run bigint, n bigint")


class HashArrays:
    """Values of distinct runs in arrays ordered by hash; a run whose place is taken has the next free one."""

    def __init__(self, runs: np.ndarray, values: np.ndarray) -> None:
        self.bits = max(4, int(2 * len(runs)).bit_length())
        room = (1 << self.bits) + len(runs) + 1
        self.runs, self.values = np.full(room, -1, np.int64), np.zeros(room, np.float32)
        place = self._hash(runs)
        while len(runs):
            free = self.runs[place] == -1
            self.runs[place[free]] = runs[free]  # of several runs for one place, the last stays
            placed = self.runs[place] == runs
            self.values[place[placed]] = values[placed]
            runs, values, place = runs[~placed], values[~placed], place[~placed] + 1

    def _hash(self, runs: np.ndarray) -> np.ndarray:
        return ((runs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def total(self, runs: np.ndarray) -> float:
        """Sum of the values of ``runs``, all of which must be there."""
        place = self._hash(runs)
        wrong = np.flatnonzero(self.runs[place] != runs)
        while len(wrong):
            place[wrong] += 1
            wrong = wrong[self.runs[place[wrong]] != runs[wrong]]
        return float(self.values[place].sum(dtype=np.float64))


def kneser_ney(counts: DataFrame, order: int = ORDER) -> DataFrame:
    """``run, p``: the smoothed probability of the last byte of each run of ``counts`` after the others.

    ``counts`` is a stored table with ``run`` and ``n``.  Shorter runs count by how many
    different bytes come before them.  A text is in the corpus that judges it, so what occurs
    only once is no evidence: the first discount is 1, which leaves such a run to the shorter
    ones.  The other two are the usual estimates.
    """
    levels = [counts.select("run", "n")]
    for length in range(order - 1, 0, -1):
        shorter = F.col("run").bitwiseAND(F.lit((1 << 8 * length) - 1))
        levels.append(stored(levels[-1].groupBy(shorter.alias("run")).agg(F.count("*").alias("n")), "run-counts"))
    rare = reduce(DataFrame.union, [level.where("n <= 4").groupBy("n").count().select(F.lit(i), "n", "count")
                                    for i, level in enumerate(levels)]).collect()  # four numbers a level
    model = None
    for i in reversed(range(order)):
        n = {k: max(1, sum(row[2] for row in rare if row[:2] == (i, k))) for k in range(1, 5)}
        share = n[1] / (n[1] + 2 * n[2])
        two, more = (min(k, max(0.01, k - (k + 1) * share * n[k + 1] / n[k])) for k in (2, 3))
        cut = F.when(F.col("n") == 1, 1.0).when(F.col("n") == 2, two).otherwise(more)
        context = Window.partitionBy(F.shiftright("run", 8))  # at most 256 rows
        level = levels[i].select("run", ((F.col("n") - cut) / F.sum("n").over(context)).alias("own"),
                                 (F.sum(cut).over(context) / F.sum("n").over(context)).alias("rest"))
        if model is None:
            model = level.select("run", (F.col("own") + F.col("rest") / 256).alias("p"))
        else:
            shorter = F.col("run").bitwiseAND(F.lit((1 << 8 * (order - 1 - i)) - 1))
            model = level.withColumn("shorter", shorter).join(
                model.select(F.col("run").alias("shorter"), F.col("p").alias("lower")), "shorter").select(
                "run", (F.col("own") + F.col("rest") * F.col("lower")).alias("p"))
    return model


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a three-word window that the text holds at least twice."""
    n = len(words)
    if n < 4:
        return 0
    first: dict[bytes, int] = {}
    ids = np.fromiter(map(first.setdefault, words, range(n)), np.int64, n)
    pairs = ids[:-1] * n + ids[1:]
    if n >= 1 << 21:  # keeps the product below 2**63
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * n + ids[2:]
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    hit = np.isin(windows, again)
    covered = np.zeros(n, bool)
    for i in range(3):
        covered[i:i + len(hit)] |= hit
    return int(covered.sum())


def measure(data: bytes) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and repeated words of one text."""
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    characters = len(data.decode("utf-8", "replace")) - sum(data.count(c.encode()) for c in WHITE_SPACE)
    return (len(words), characters, sum(data.count(bytes([s])) for s in SYMBOLS),
            len(lines) - len(set(lines)), repeated_words(words))


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def score(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """``key`` (``id, lang, text`` with the text's hash), the measures and ``log_perplexity`` of every row.

    Log perplexity is the mean surprise for each byte under the model of all ``docs``; it is
    0 for a text shorter than one run.  A null text counts as empty.
    """
    blocks = _blocks(docs, key, text, lang)
    runs = stored(count_runs(blocks).groupBy("run").agg(
        F.sum("n").alias("n"), F.collect_list(F.col("block").cast("int")).alias("blocks")), "run-counts")
    answers = runs.select("run", "blocks").join(kneser_ney(runs), "run").select(
        F.explode(F.col("blocks").cast("array<bigint>")).alias("block"), "run", (-F.log("p")).cast("float").alias("surprise"))
    kind = blocks.schema["key"].dataType.simpleString()

    def judge(block: pa.Table, known: pa.Table) -> pa.Table:
        if not block.num_rows:
            return pa.table({})
        surprise, rows = HashArrays(known["run"].to_numpy(), known["surprise"].to_numpy()), []
        for data in _texts(block):
            total = sum(map(surprise.total, _spans(data)))
            rows.append((*measure(data), float(total / max(1, len(data) - ORDER + 1))))
        return pa.table([block["key"], *map(pa.array, zip(*rows, strict=True))], names=["key", *MEASURES, "log_perplexity"])

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        judge, f"key {kind}, {', '.join(f'{m} bigint' for m in MEASURES)}, log_perplexity double")


def assess(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """The rows of :func:`score` with ``base_failed`` and the verdict ``kept``.

    A language's band lies around the median of its documents that the measures let pass;
    documents without a language form a group of their own.  Repeated rows are judged one by one.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    scored = stored(score(docs, key, text, lang).withColumn("base_failed", failed), "quality-scores")
    group = F.struct("key.lang").alias("group")
    bands = scored.where("not base_failed").groupBy(group).agg(
        F.percentile_approx("log_perplexity", [0.25, 0.5, 0.75], 1000).alias("q"))
    reach = F.greatest(F.lit(BAND_LEAST), BAND_RANGES * (F.col("q")[2] - F.col("q")[0]))
    inside: Column = F.col("log_perplexity").between(BAND_LOW * F.col("q")[1], F.col("q")[1] + reach)
    return scored.withColumn("group", group).join(bands, "group", "left").select(
        *scored.columns, (~F.col("base_failed") & F.coalesce(inside, F.lit(False))).alias("kept"))


def keep_good(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that pass the rules."""
    good = assess(docs, key, text, lang).where("kept").select("key").distinct()
    own = F.struct(F.col(key).alias("id"), F.col(lang).cast("string").alias("lang"), F.xxhash64(text).alias("text"))
    return docs.select(own.alias("key"), F.struct(*docs.columns).alias("row")).join(good, "key", "left_semi").select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict for every stored document, with a model of the same documents."""
    return assess(documents(spark, folder, "doc_id", "text", "lang")).select(
        F.col("key.id").alias("doc_id"), *MEASURES, "base_failed", "kept", "log_perplexity")
