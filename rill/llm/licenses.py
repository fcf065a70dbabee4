"""License scans: exact phrases, and text blocks that contain most of a license notice.

Blocks are the sentences of a text; a blank line ends one too, a single line break does
not, so wrapped notices stay whole.  A block matches a notice if it holds at least a
given share of the notice's distinct words, and the words that tell its license apart.  The search is an exact
set-similarity join: Spark counts how often the notices' words occur in the whole
corpus, and the words of each notice are put in that order, rarest first.  A
matching block must hold one of the first few words, which almost no other block
has; length and position then bound the possible overlap before it is counted.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.llm.corpus import documents, map_texts, utf8

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Label and text of each notice that blocks are compared with.
NOTICES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("mit", "Released under the MIT License"),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("gpl-3", "This work is licensed under the GNU General Public License, version 3"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("all-rights-reserved", "All rights reserved"),
)
#: What a block must hold, in words between single blanks, whatever else of the notice is missing.
TELLING = {label: [re.compile(pattern) for pattern in patterns] for label, patterns in {
    "mit": (rb" mit licen[sc]e | person obtaining a copy of this software ",),
    "apache-2": (rb" apache (?:software )?licen[sc]e (?:version |v )?v?2 (?!1 )",),
    "cc-by-nc": (rb" by nc ",),
    "gpl-3": (rb" gnu general public licen[sc]e ", rb" (?:version |v|gpl ?|licen[sc]e )3 "),
    "bsd": (rb" redistribution and use ", rb" source and binary forms "),
    "all-rights-reserved": (rb" all rights reserved ",),
}.items()}
CONTAINMENT = 0.8
_GAPS = re.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: The end of a sentence, or a line that is blank apart from comment marks.
_BLOCK_END = re.compile(rb"[.!?;](?=\s)|\n[^\S\n]*+[#*/%;<>!-]*+[^\S\n]*+(?=\n)")


def words(text: bytes) -> list[bytes]:
    """Words of lower-cased text: runs of letters, digits and non-ASCII characters."""
    return _GAPS.sub(b" ", text.lower()).split()


def tells_apart(label: str, block: bytes) -> bool:
    """Whether a block holds the words that no notice of another license has."""
    spaced = b" " + b" ".join(words(block)) + b" "
    return all(pattern.search(spaced) for pattern in TELLING[label])


class NoticeIndex:
    """Notices with their words in ascending corpus frequency, found by the words of their prefixes."""

    def __init__(self, counts: dict[bytes, int], notices: tuple[tuple[str, str], ...] = NOTICES,
                 containment: float = CONTAINMENT) -> None:
        self.entries: list[tuple[str, list[bytes], int]] = []
        self.by_word: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for label, text in notices:
            ordered = sorted(set(words(text.encode())), key=lambda w: (counts.get(w, 0), w))
            least = math.ceil(containment * len(ordered) - 1e-9)
            for place in range(len(ordered) - least + 1):
                self.by_word[ordered[place]].append((len(self.entries), place))
            self.entries.append((label, ordered, least))

    def matches(self, block: bytes) -> Iterator[tuple[str, float]]:
        """Label and containment of every notice that the block holds enough of."""
        held = set(words(block))
        seen = set()
        for word in self.by_word.keys() & held:
            for number, place in self.by_word[word]:
                label, ordered, least = self.entries[number]
                # The first shared word is at this place or before, so at most the rest can be shared.
                if number in seen or len(held) < least:
                    continue
                if len(ordered) - place < least and not held.intersection(ordered[:place]):
                    continue
                seen.add(number)
                shared = len(held.intersection(ordered))
                if shared >= least:
                    yield label, shared / len(ordered)


def count_words(docs: DataFrame, vocabulary: set[bytes], text: str = "text") -> dict[bytes, int]:
    """In how many of all texts each word of a small vocabulary occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for data in utf8(batch.column(0)):
                counts.update(vocabulary.intersection(words(data)))
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())],
                                         names=["word", "n"])

    counted = docs.select(text).mapInArrow(run, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(row["word"]): row["n"] for row in counted.collect()}


def _phrase_places(spaced: bytes) -> list[tuple[int, str]]:
    """Word number and label of every phrase in words that single blanks surround."""
    places = []
    for phrase, label in PHRASES.items():
        wanted = f" {phrase} ".encode()
        at = spaced.find(wanted)
        while at >= 0:
            places.append((spaced.count(b" ", 0, at), label))
            at = spaced.find(wanted, at + 1)
    return places


def _blocks(data: bytes) -> Iterator[tuple[int, int]]:
    """Start and end of every block of a text, in bytes."""
    start = 0
    for end in _BLOCK_END.finditer(data):
        yield start, end.start()
        start = end.end()
    yield start, len(data)


def find_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every phrase and every matching block of each row of ``docs``; a null text counts as empty.

    Columns: ``n_words``; ``phrases`` with the first word's number and the label;
    ``notices`` with the block's start and end in characters, label and containment.
    """
    vocabulary = {word for _, notice in NOTICES for word in words(notice.encode())}
    index = docs.sparkSession.sparkContext.broadcast(NoticeIndex(count_words(docs, vocabulary, text)))
    phrase = pa.struct([("word", pa.int64()), ("label", pa.string())])
    notice = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string()), ("containment", pa.float64())])

    def notices(data: bytes) -> Iterator[dict[str, object]]:
        for start, end in _blocks(data):
            block, best = data[start:end], {}
            for label, share in index.value.matches(block):
                if tells_apart(label, block):
                    best[label] = max(share, best.get(label, 0.0))
            if best:
                first = len(data[:start].decode())
                for label, share in best.items():
                    yield {"start": first, "end": first + len(block.decode()), "label": label, "containment": share}

    def run(texts: pa.Array) -> dict[str, object]:
        sizes, phrases, found = [], [], []
        for data in utf8(texts):
            own = words(data)
            sizes.append(len(own))
            phrases.append([{"word": place, "label": label} for place, label in _phrase_places(b" " + b" ".join(own) + b" ")])
            found.append([] if index.value.by_word.keys().isdisjoint(own) else list(notices(data)))
        return {"n_words": pa.array(sizes, pa.int64()), "phrases": pa.array(phrases, pa.list_(phrase)),
                "notices": pa.array(found, pa.list_(notice))}

    return map_texts(docs, key, text, "n_words bigint, phrases array<struct<word:bigint,label:string>>, "
                                      "notices array<struct<start:bigint,end:bigint,label:string,containment:double>>", run)


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """A summary of :func:`find_licenses`, one row for every row of ``docs``.

    Columns: ``n_words``; number, first and last word of the exact phrases and
    their labels; ``labels`` with those of the notices found too; ``score``, the
    largest containment (1 for a phrase, 0 for nothing).
    """
    places, base = F.col("phrases.word"), F.col("phrases.label")

    def listed(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return find_licenses(docs, key, text).select(
        key, "n_words", F.size("phrases").cast("bigint").alias("n_base"), F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"), listed(base).alias("base_labels"),
        listed(F.concat(base, F.col("notices.label"))).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.containment"), F.lit(0.0))).alias("score"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every stored document."""
    return scan_licenses(documents(spark, folder, "doc_id", "text"))
