"""Toxicity scores from a weighted finite-state pattern grammar.

A lexicon transducer turns words into classes with weights: insults, threats,
targets, negations and reported speech.  Three small automata read the classes of a
clause side by side, and their joint state scales the weight of each insult or
threat: it counts more when the clause has a target, less after a negation or in
reported speech.  A document's clause weights give its score.

Insults are a short list of common ones and the words and word beginnings that
labelled documents show to be typical of toxic text.  They are learned from a
bounded sample of labelled rows, as is the curve that turns weights into scores.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.llm.corpus import documents, hashed_sample, map_texts
from rill.llm.language import held_out
from rill.sources.tables import load

#: Labelled rows learned from at most; a quarter of them only sets the curve.
SAMPLE_ROWS = 8_000
#: Lengths of word beginnings that the lexicon may hold, besides whole words.
STEMS = range(5, 10)
#: An entry is in at least so many toxic documents of the sample, and they are this share of its documents.
LEAST_DOCUMENTS, LEAST_SHARE = 5, 0.75
PREDICTED_FROM = 0.7

WORDS = {
    "insult": "idiot stupid moron loser scum trash clown pathetic worthless disgusting dumb imbecile "
              "idiotin dummkopf abschaum trottel versager crétin imbécile minable abruti estúpido imbécil basura",
    "threat": "kill hurt destroy burn strangle töten verprügeln vernichten tuer frapper détruire matar golpear destruir",
    "target": "you your he she they him her them du dich dein ihr sie tu toi vous ils elles tú usted ustedes ellos",
    "negation": "not never no nicht nie kein keine ne jamais non nunca jamás",
    "report": "said says wrote claimed reported sagte schrieb berichtete dit écrit affirmé dijo escribió afirmó",
}
CLASSES = {word: kind for kind, words in WORDS.items() for word in words.split()}
#: Weight of a listed insult or threat; learned entries have weights of their own.
LISTED = {"insult": 5.0, "threat": 2.0}
#: Factors of the automata: a clause with a target; within so many words after a negation; after a reporting verb.
TARGETED, NEGATED, NEGATION_REACH, REPORTED = 1.25, 0.6, 2, 0.8
_WORD = re.compile(r"[^\W\d_]+")
_CLAUSE_END = re.compile(r"[.,;:!?\n]")


@dataclass(frozen=True)
class ToxicityGrammar:
    """Weights of learned entries (whole words end with a blank) and the curve's coefficients."""

    entries: dict[str, float]
    curve: tuple[float, ...]

    def automaton(self) -> ahocorasick.Automaton:
        """The lexicon transducer: reads a text and gives an entry's length and weight where it ends."""
        machine = ahocorasick.Automaton()
        listed = {f"{word} ": LISTED[kind] for word, kind in CLASSES.items() if kind in LISTED}
        for entry, weight in {**self.entries, **listed}.items():
            machine.add_word(entry.rstrip(), (len(entry.rstrip()), entry.endswith(" "), weight))
        machine.make_automaton()
        return machine


def clause_weight(words: list[str], weights: dict[int, float]) -> float:
    """Weight of a clause whose words at the given places are insults or threats."""
    kinds = [CLASSES.get(word) for word in words]
    total, negated, reported = 0.0, 0, False
    for place, kind in enumerate(kinds):
        if place in weights:
            total += weights[place] * (NEGATED if negated else 1.0) * (REPORTED if reported else 1.0)
        negated = NEGATION_REACH if kind == "negation" else max(0, negated - 1)
        reported = reported or kind == "report"
    return total * (TARGETED if "target" in kinds else 1.0)


def features(text: str, machine: ahocorasick.Automaton) -> tuple[float, float, float]:
    """Sum and largest of the clause weights, and the text's length, on log scales."""
    lowered, hits = text.lower(), {}
    for end, (size, whole, weight) in machine.iter(lowered) if len(machine) else ():
        start = end - size + 1
        if (start and lowered[start - 1].isalpha()) or (whole and lowered[end + 1:end + 2].isalpha()):
            continue
        hits[start] = max(weight, hits.get(start, 0.0))
    clauses, starts, at = [], sorted(hits), 0
    while at < len(starts):
        begin = max(lowered.rfind(mark, 0, starts[at]) for mark in ".,;:!?\n") + 1
        close = _CLAUSE_END.search(lowered, starts[at])
        end = close.start() if close else len(lowered)
        found = list(_WORD.finditer(lowered, begin, end))
        inside = {i: hits[m.start()] for i, m in enumerate(found) if m.start() in hits}
        clauses.append(clause_weight([m.group() for m in found], inside))
        while at < len(starts) and starts[at] < end:
            at += 1
    return float(np.log1p(sum(clauses))), float(np.log1p(max(clauses, default=0))), float(np.log1p(len(text)))


def _entries(text: str) -> set[str]:
    words = set(_WORD.findall(text.lower()))
    return {f"{w} " for w in words if len(w) > 3} | {w[:n] for w in words for n in STEMS if len(w) > n}


def learn_entries(sample: DataFrame) -> dict[str, float]:
    """Words and beginnings typical of toxic rows of ``sample`` (``text, toxic``), with log-odds weights."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                counts[toxic].update(_entries(text or ""))
                counts[toxic][""] += 1
        names = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), *(pa.array([c[n] for n in names], pa.int64()) for c in counts)],
            names=["entry", "clean", "toxic"])

    found = sample.select("text", "toxic").mapInArrow(run, "entry string, clean bigint, toxic bigint").groupBy(
        "entry").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).filter(
        (F.col("entry") == "") | ((F.col("toxic") >= LEAST_DOCUMENTS)
                                  & (F.col("toxic") >= LEAST_SHARE * (F.col("toxic") + F.col("clean"))))).collect()
    rows = {row["entry"]: (row["clean"], row["toxic"]) for row in found}
    clean, toxic = rows.pop("", (0, 0))
    return {entry: float(np.log((t + 0.5) / (toxic + 1)) - np.log((c + 0.5) / (clean + 1)))
            for entry, (c, t) in rows.items()}


def fit_curve(rows: np.ndarray, truth: np.ndarray, steps: int = 30) -> tuple[float, ...]:
    """Logistic regression by Newton steps with a small penalty; without both classes, a fixed curve."""
    if len(set(truth.tolist())) < 2:
        return (-3.0, 2.0, 0.0, 0.0)
    x = np.column_stack([np.ones(len(rows)), rows])
    beta, penalty = np.zeros(x.shape[1]), np.eye(x.shape[1]) * 0.1
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        beta -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (p - truth) + penalty @ beta)
    return tuple(map(float, beta))


def learn(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityGrammar:
    """Learn a grammar from ``labels`` (``doc_id, toxic``) and the texts of ``docs``.

    At most ``sample_rows`` labelled rows are used, chosen by a hash of their id;
    rows without a label or text teach nothing.
    """
    chosen = hashed_sample(labels.filter("toxic is not null and doc_id is not null").select(
        "doc_id", F.col("toxic").cast("int").alias("toxic"), F.xxhash64("doc_id").alias("order")), "order", sample_rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    entries = learn_entries(sample.filter("pmod(order, 4) > 0"))
    drawn = sample.filter("pmod(order, 4) = 0").select("toxic", "text")
    machine_of = ToxicityGrammar(entries, ())

    def run(texts: pa.Array) -> dict[str, object]:
        machine = machine_of.automaton()
        columns = zip(*(features(t or "", machine) for t in texts.to_pylist()), strict=True)
        return dict(zip(("total", "largest", "length"), map(list, columns), strict=True))

    rows = map_texts(drawn, "toxic", "text", "total double, largest double, length double", run).collect()
    return ToxicityGrammar(entries, fit_curve(np.array([row[1:] for row in rows], float).reshape(-1, 3),
                                              np.array([row[0] for row in rows], float)))


def score_texts(docs: DataFrame, grammar: ToxicityGrammar, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, score`` from 0 to 1 for every row; a null text scores as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(grammar)

    def run(texts: pa.Array) -> dict[str, object]:
        machine, curve = shared.value.automaton(), np.array(shared.value.curve)
        rows = np.array([(1.0, *features(t or "", machine)) for t in texts.to_pylist()])
        return {"score": 1 / (1 + np.exp(-np.clip(rows @ curve, -30, 30)))}

    return map_texts(docs, key, text, "score double", run)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every stored document, learned from two thirds of the labelled ones."""
    docs, labels = documents(spark, folder, "doc_id", "text"), load(spark, folder, "labels")
    grammar = learn(docs, labels.filter(~held_out(F.col("doc_id"), 3, 1)))
    return score_texts(docs, grammar).select(
        "doc_id", held_out(F.col("doc_id"), 3, 1).alias("held_out"), "score",
        (F.col("score") >= PREDICTED_FROM).cast("int").alias("predicted"))
