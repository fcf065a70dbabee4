"""Document fingerprints from chains of content words that follow common words.

Wherever a common word (an anchor) stands, the next two content words and the anchor
form a signature.  Running prose has many anchors, menus and tables have few, so the
set of signatures stands for what a page says.  Two sets whose sizes lie far apart
cannot be similar; the comparison stops as soon as a bound from the sizes shows that.

The search for all similar documents puts each set's signatures in one order, rarest in
the corpus first.  Two similar sets share one of their first few signatures, so only sets
that meet there, in the same or neighbouring size classes, are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.llm.components import connected_components
from rill.llm.corpus import documents, map_texts, stored, utf8

#: Common words of English, German, French and Spanish.
ANCHORS = frozenset(
    "the a an of to in is was are and that it for on with as at by be this from or "
    "der die das und ist von zu mit den ein eine im nicht des dem sich auf für als auch "
    "le la les de et est un une du que en pour dans il au sur pas des "
    "el los las y del por con para se una no su es lo como".encode().split())
CHAIN = 2
SIMILAR = 0.8
#: Sets that share a signature are compared in slices of about this many, so that no task holds them all.
SLICE = 2_000
_MARKS = b".,;:!?\"'()[]{}*#$%&|"


def signatures(data: bytes) -> np.ndarray:
    """The text's signatures as ascending 32-bit hashes.

    A text without any chain has one signature, of all its words; an empty one has none.
    """
    content: list[bytes] = []
    anchors: list[tuple[bytes, int]] = []
    for word in data.lower().split():
        word = word.strip(_MARKS)
        if word in ANCHORS:
            anchors.append((word, len(content)))
        elif word:
            content.append(word)
    chains = {b" ".join((anchor, *content[at:at + CHAIN])) for anchor, at in anchors if at + CHAIN <= len(content)}
    if not chains and data:
        chains = {b" ".join(data.split())}
    return np.unique(np.fromiter(map(xxhash.xxh32_intdigest, chains), np.uint32, len(chains)))


def size_class(size: int, similarity: float) -> int:
    """Sets of at least this similarity are in the same or in neighbouring size classes."""
    return int(np.log(max(1, size)) / -np.log(similarity))


def pruned_jaccard(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity of two ascending sets; 0 as soon as it must be below ``least``.  Empty sets are equal."""
    if not len(a) and not len(b):
        return 1.0
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    if least and abs(size_class(len(a), least) - size_class(len(b), least)) > 1:
        return 0.0
    if not len(a) or not len(b) or a[-1] < b[0] or b[-1] < a[0]:
        return 0.0
    shared = len(np.intersect1d(a, b, assume_unique=True))
    value = shared / (len(a) + len(b) - shared)
    return value if value >= least else 0.0


def fingerprint(sigs: np.ndarray) -> str:
    """A signature set as text, eight hexadecimal digits for each signature."""
    return sigs.astype(">u4").tobytes().hex()


def replace_second_half(text: str, following: str) -> str:
    """``text`` with its last half, rounded down, replaced by as much of the beginning of ``following``."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def in_sequence(docs: DataFrame, key: str, text: str, slices: int) -> DataFrame:
    """``slice, extra, key, text`` such that each slice holds consecutive rows and, last, a copy of the next row.

    Slices are key ranges cut at approximate quantiles, so each text moves once.
    The last slice ends with the first row of all.  Keys must not be null.
    """
    cuts = docs.select(key).approxQuantile(key, [i / slices for i in range(1, slices)], 0.1 / slices) if slices > 1 else []
    cuts = sorted({int(cut) for cut in cuts})
    place = F.lit(0) if not cuts else F.aggregate(
        F.array(*map(F.lit, cuts)), F.lit(0), lambda n, cut: n + (F.col(key) > cut).cast("int"))
    placed = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"), place.alias("slice"))
    firsts = [(row["slice"], row["first"]) for row in docs.select(F.col(key).alias("key"), place.alias("slice")).groupBy(
        "slice").agg(F.min("key").alias("first")).orderBy("slice").collect()]
    before = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}
    heads = docs.sparkSession.createDataFrame(list(before.items()), "head bigint, earlier int")
    copies = F.array(F.struct(F.col("slice"), F.lit(False).alias("extra")),
                     F.struct(F.col("earlier").alias("slice"), F.lit(True).alias("extra")))
    return placed.join(F.broadcast(heads), placed["key"] == heads["head"], "left").select(
        F.explode(F.when(F.col("earlier").isNull(), F.slice(copies, 1, 1)).otherwise(copies)).alias("to"), "key", "text").select(
        "to.slice", "to.extra", "key", "text").repartitionById(slices, F.col("slice")).sortWithinPartitions("slice", "extra", "key", "text")


def compare_with_next(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every row and compare it with its half-replaced text and with the next row by ``key``.

    A null text counts as empty.  The last row is followed by the first.  Rows with
    equal keys follow each other in the order of their texts; rows with a null key
    have no place in the sequence and are left out.
    """
    slices = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = in_sequence(docs.filter(F.col(key).isNotNull()), key, text, slices)

    def row(number: int, own: str, sigs: np.ndarray, following: str, next_sigs: np.ndarray) -> tuple:
        edited = replace_second_half(own, following)
        changed = signatures(edited.encode())
        return (number, len(own), hashlib.sha256(edited.encode()).hexdigest(), fingerprint(sigs), fingerprint(changed),
                pruned_jaccard(sigs, changed), pruned_jaccard(sigs, next_sigs))

    names = (key, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next")
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the row that waits for the next one of its slice
        for batch in batches:
            made = []
            for part, extra, number, own in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                sigs = signatures(own.encode())
                if held and held[0] == part:
                    made.append(row(*held[1:], own, sigs))
                held = None if extra else (part, number, own, sigs)
            if made:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, k) for v, k in zip(zip(*made, strict=True), kinds, strict=True)], names=list(names))

    return ordered.mapInArrow(run, f"`{key}` bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
                                   "edited_fingerprint string, near_edited double, near_next double")


def _meeting_places(sets: DataFrame, least: float) -> DataFrame:
    """``place, set_id``: the places where each set meets all sets that can be similar to it."""
    parts = sets.select("set_id", "size", "level", F.explode("sigs").alias("sig"))
    shared = parts.groupBy("sig").agg(F.count("*").alias("n")).filter("n > 1")
    held = parts.join(shared, "sig").groupBy("set_id", "size", "level").agg(
        F.array_sort(F.collect_list(F.struct("n", "sig"))).alias("held"))
    # Signatures of no other set come first in the order and need no place.
    first = F.col("size") - F.ceil(F.lit(least) * F.col("size") - 1e-9) + 1 - (F.col("size") - F.size("held"))
    levels = F.explode(F.array(F.col("level") - 1, F.col("level"))).alias("level")
    placed = stored(held.filter(first > 0).select("set_id", "level", F.explode(F.slice("held", 1, first.cast("int"))).alias("x"))
                    .select("set_id", F.col("x.sig").alias("sig"), levels), "signature-places")
    slices = placed.groupBy("sig", "level").agg(F.count("*").alias("n")).filter("n > 1").select(
        "sig", "level", F.ceil(F.col("n") / SLICE).cast("int").alias("slices"))
    own = F.pmod(F.xxhash64("set_id"), F.col("slices")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("slices") - 1), lambda other: F.struct(
        F.col("sig"), F.col("level"), F.least(own, other).alias("a"), F.greatest(own, other).alias("b")))
    return placed.join(slices, ["sig", "level"]).select(F.explode(pairs).alias("place"), "set_id")


def link_similar(members: list[tuple[str, np.ndarray]], least: float) -> list[tuple[str, str]]:
    """Links that connect all similar sets; a set is compared with a connected group until one member is similar."""
    groups: list[list[tuple[str, np.ndarray]]] = []
    links = []
    for name, sigs in members:
        near, rest = [(name, sigs)], []
        for group in groups:
            match = next((other for other, theirs in group if pruned_jaccard(sigs, theirs, least)), None)
            if match is None:
                rest.append(group)
            else:
                links.append((min(name, match), max(name, match)))
                near = group + near
        groups = [*rest, near]
    return links


def group_similar(docs: DataFrame, key: str = "doc_id", text: str = "text", least: float = SIMILAR) -> DataFrame:
    """``key, class_id`` for every row of ``docs``, wherever similar rows stand.

    Rows whose signature sets have a Jaccard similarity of ``least`` or more, above 0,
    are linked; ``class_id`` is the smallest key reachable over such links, the row's
    own included.  A null text counts as empty.
    """

    def sign(texts: pa.Array) -> dict[str, object]:
        sets = [signatures(data) for data in utf8(texts)]
        return {"sigs": pa.array(sets, pa.list_(pa.int64())), "size": pa.array(map(len, sets), pa.int32()),
                "level": pa.array([size_class(len(s), least) for s in sets], pa.int32()),
                "set_id": pa.array([hashlib.sha256(s.tobytes()).hexdigest() for s in sets], pa.string())}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, members = None, []
        for batch in batches:
            made = []
            for i, (now, name) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)):
                if now != place:
                    made += link_similar(members, least)
                    place, members = now, []
                members.append((name, np.array(batch.column(2)[i].values)))
            yield _link_rows(made)
        yield _link_rows(link_similar(members, least))

    marked = stored(map_texts(docs.select(F.col(key).alias("key"), text), "key", text,
                              "sigs array<bigint>, size int, level int, set_id string", sign), "signature-sets")
    sets = stored(marked.dropDuplicates(["set_id"]).drop("key"), "distinct-signature-sets")
    meeting = _meeting_places(sets, least).join(sets.select("set_id", "sigs"), "set_id").select("place", "set_id", "sigs")
    links = meeting.repartition("place").sortWithinPartitions("place", "set_id").mapInArrow(compare, "low string, high string")
    reached = connected_components(links).withColumnRenamed("node", "set_id")
    keyed = stored(marked.select("key", "set_id").join(reached, "set_id", "left").select(
        "key", F.coalesce("component", "set_id").alias("component")), "signature-classes")
    smallest = keyed.groupBy("component").agg(F.min("key").alias("class_id"))
    return keyed.join(smallest, "component").select(F.col("key").alias(key), "class_id")


def _link_rows(links: list[tuple[str, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([link[i] for link in links], pa.string()) for i in (0, 1)], names=["low", "high"])


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all stored documents and their likeness to an edited text and to the next document."""
    return compare_with_next(documents(spark, folder, "doc_id", "text"))
