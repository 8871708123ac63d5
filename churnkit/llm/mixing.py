"""Mixing documents so that the expected tokens of each domain reach their target shares.

A classifier learned from a table of labelled documents gives every document a
probability for each domain, so that a document can count partly for several.
Each document then gets a rate, the probability of keeping it.  The rates solve a
least squares problem by projected gradient steps: the expected tokens of each
domain shall meet their targets, and no rate shall leave 1 without need.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.llm.text import stored
from churnkit.llm.words import ALPHANUMERIC, Texts, hash_words, row_sums, text_pieces

#: Shares of the byte classes of a text that the classifier looks at besides its words.
BYTE_CLASSES = (b"#*$%&|<>@^~=", b"!?", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789")
VOCABULARY = 400
POSTERIOR_STEPS = 64


@dataclass
class DomainModel:
    domains: list[str]
    terms: np.ndarray
    weights: np.ndarray  # (words, byte classes, constant) x domain


def _byte_shares(texts: Texts) -> np.ndarray:
    kind = np.zeros(256, np.int64)
    for i, members in enumerate(BYTE_CLASSES):
        kind[np.frombuffer(members, np.uint8)] = i + 1
    kinds = kind[texts.data]
    sums = [row_sums((kinds == i + 1).astype(np.int64), texts.offsets) for i in range(len(BYTE_CLASSES))]
    # Up to a tenth of the text the share matters, beyond it no more.
    return np.minimum(10 * np.column_stack(sums) / np.maximum(np.diff(texts.offsets), 1)[:, None], 1.0)


def _features(texts: Texts, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which terms each text has, its byte shares and a constant; and its number of words."""
    words = hash_words(texts, ALPHANUMERIC)
    out = np.zeros((len(words.bounds) - 1, len(terms) + len(BYTE_CLASSES) + 1))
    if len(terms) and len(words.hashes):
        places = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
        hits = np.flatnonzero(terms[places] == words.hashes)
        out[np.searchsorted(words.bounds, hits, "right") - 1, places[hits]] = 1
    out[:, len(terms) : -1], out[:, -1] = _byte_shares(texts), 1
    return out, np.diff(words.bounds)


def _choose_terms(present: list[np.ndarray], classes: np.ndarray, domains: int) -> np.ndarray:
    """The words whose presence differs most between the domains, by the chi-squared statistic."""
    terms, number = np.unique(np.concatenate(present), return_inverse=True)
    seen = np.zeros((len(terms), domains))
    np.add.at(seen, (number, np.repeat(classes, [len(p) for p in present])), 1)
    sizes = np.bincount(classes, minlength=domains)
    expected = seen.sum(1, keepdims=True) * sizes / sizes.sum()
    score = ((seen - expected) ** 2 / np.maximum(expected, 1e-9)).sum(1)
    score[seen.sum(1) < 5] = 0
    return np.sort(terms[np.argsort(-score, kind="stable")[:VOCABULARY]][: int((score > 0).sum())])


def train_domains(docs: DataFrame, examples: DataFrame, max_docs: int = 1500) -> DomainModel:
    """Learn from ``examples`` of ``doc_id, domain``; nulls are ignored.

    About ``max_docs`` documents of each domain are used, chosen by a hash of
    their id.  That bound holds for any table, so the sample can be sent to all
    executors and its texts to the driver.
    """
    labelled = examples.where("doc_id is not null and domain is not null").groupBy("doc_id").agg(F.min("domain").alias("domain"))
    sizes = {r["domain"]: r["count"] for r in labelled.groupBy("domain").count().collect()}
    if not sizes:
        return DomainModel([], np.zeros(0, np.uint64), np.zeros((len(BYTE_CLASSES) + 1, 0)))
    limit = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, int(1_000_000 * max_docs / n) + 1)])
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < limit[F.col("domain")])
    rows = docs.join(F.broadcast(sample), "doc_id").select("doc_id", "domain", "text").toArrow().sort_by("doc_id")
    domains = sorted(sizes)
    if not rows.num_rows:
        return DomainModel(domains, np.zeros(0, np.uint64), np.zeros((len(BYTE_CLASSES) + 1, len(domains))))
    classes = np.searchsorted(domains, rows["domain"].to_pylist())
    pieces = list(text_pieces(rows["text"]))
    present = []
    for texts in pieces:
        words = hash_words(texts, ALPHANUMERIC)
        present += [np.unique(w) for w in np.split(words.hashes, words.bounds[1:-1])]
    terms = _choose_terms(present, classes, len(domains))
    features = np.concatenate([_features(texts, terms)[0] for texts in pieces])

    # Softmax regression with each domain weighted alike, by accelerated gradient steps.
    goal = np.eye(len(domains))[classes]
    weight = 1 / (np.bincount(classes, minlength=len(domains))[classes] * len(domains))
    weights = previous = np.zeros((features.shape[1], len(domains)))
    rate = 2 / max(1e-9, (weight * (features**2).sum(1)).sum())
    for step in range(1500):
        ahead = weights + step / (step + 3) * (weights - previous)
        scores = features @ ahead
        chance = np.exp(scores - scores.max(1, keepdims=True))
        chance /= chance.sum(1, keepdims=True)
        gradient = features.T @ ((chance - goal) * weight[:, None]) + 1e-4 * ahead
        previous, weights = weights, ahead - rate * gradient
    weights[-1] += np.log([sizes[d] / sum(sizes.values()) for d in domains])
    return DomainModel(domains, terms, weights)


def domain_posteriors(docs: DataFrame, model: DomainModel) -> DataFrame:
    """``doc_id, tokens, posterior``: the number of words, and the probability of each domain of the model."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for texts in text_pieces(batch.column("text")):
                features, tokens = _features(texts, model.terms)
                scores = features @ model.weights
                chance = np.exp(scores - scores.max(1, keepdims=True, initial=-np.inf)) if len(model.domains) else scores
                chance /= np.maximum(chance.sum(1, keepdims=True), 1e-300)
                bounds = np.arange(len(tokens) + 1, dtype=np.int32) * len(model.domains)
                columns = [batch.column("doc_id").slice(texts.first_row, len(tokens)), pa.array(tokens, pa.int64())]
                yield pa.record_batch([*columns, pa.ListArray.from_arrays(bounds, pa.array(chance.ravel()))], ["doc_id", "tokens", "posterior"])

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, tokens long, posterior array<double>")


def _rate(errors: list[list[float]], pull: float) -> Column:
    """A document's rate after one projected step for each of ``errors``, starting at 1."""
    history = F.from_json(F.lit(json.dumps(errors)), "array<array<double>>")

    def step(rate: Column, error: Column) -> Column:
        slope = F.aggregate(F.zip_with("level", error, lambda p, e: p * e), F.lit(0.0), lambda a, x: a + x)
        moved = rate - (slope + pull * (rate - 1)) / (1 + pull)
        return F.least(F.lit(1.0), F.greatest(F.lit(0.0), moved))

    return F.aggregate(history, F.lit(1.0), step)


def mix_documents(
    docs: DataFrame,
    examples: DataFrame,
    targets: dict[str, float],
    max_docs: int = 1500,
    steps: int = 60,
    tolerance: float = 1e-4,
    pull: float = 0.02,
) -> DataFrame:
    """``doc_id, tokens, posterior, rate, kept`` for every row of ``docs``.

    ``examples`` has ``doc_id`` and ``domain``; ``targets`` gives each domain's
    share of the kept tokens, and domains without a target get none.  The total
    follows from the domain with the largest share, which stays whole; the other
    shares are upper limits, so a scarce or absent domain falls short of its share
    and costs no documents of the others.  ``rate`` is the chance of keeping a
    document, and ``kept`` draws it by a hash of ``doc_id``.  Null and empty texts
    have no tokens and follow the rate of their posterior; without examples, all
    rates are 1.
    """
    model = train_domains(docs, examples, max_docs)
    # Documents of nearly the same posterior share a rate, so the steps run on far fewer rows.
    level = F.transform("posterior", lambda p: F.round(p * POSTERIOR_STEPS) / POSTERIOR_STEPS)
    scored = stored(domain_posteriors(docs, model).withColumn("level", level), "posteriors")
    levels = stored(scored.groupBy("level").agg(F.sum("tokens").cast("double").alias("tokens")), "posterior-levels")
    count = len(model.domains)

    def expected(rate: Column) -> np.ndarray:
        sums = [F.sum(F.col("tokens") * rate * F.col("level")[i]) for i in range(count)]
        return np.array([x or 0.0 for x in levels.agg(*sums).first()])

    errors: list[list[float]] = []
    if count:
        there = expected(F.lit(1.0))
        share = np.array([targets.get(d, 0.0) for d in model.domains])
        largest = (share > 0) & (share == share.max())
        total = (there[largest] / share[largest]).max() if largest.any() else 0.0
        goal = np.minimum(total * share, there)
        for _ in range(steps):
            now = expected(_rate(errors, pull)) if errors else there
            error = (now - goal) / np.maximum(there, 1.0)
            if errors and np.abs(error - errors[-1]).max() < tolerance:
                break
            errors.append(error.tolist())
    rate = _rate(errors, pull) if errors else F.lit(1.0)
    draw = F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(1 << 30)) / (1 << 30)
    return scored.select("doc_id", "tokens", "posterior", rate.alias("rate")).withColumn("kept", draw < F.col("rate"))
