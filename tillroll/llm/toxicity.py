"""Toxicity categories predicted one after another by a classifier chain.

Each category has a linear (logistic) model over the presence of telling words
and word beginnings (so that inflected forms count together), and over the
probabilities of the categories before it.  While training, those probabilities
are out-of-fold predictions, so later models learn how far the earlier ones can
be trusted on new text rather than on text they have seen.

The chain is fitted on a bounded sample of labelled documents; every document
is then scored where it lies.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm import words

SAMPLE = 6_000  # labelled documents a chain is fitted on
FEATURES = 200  # words a category's model may use
LEAST_DOCUMENTS = 5  # in which a word has to occur
FOLDS = 3
BEGINNING = 5  # letters
NOT_LETTERS = r"[^\pL]+"


@dataclass(frozen=True)
class Link:
    """One category's model: weights for words, then for the earlier categories, then the constant."""

    category: str
    words: list[str]
    weights: np.ndarray


def probability(scores: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(scores, -30, 30)))


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.3, steps: int = 25) -> np.ndarray:
    """Ridge logistic regression by Newton steps; the last weight is the constant."""
    x = np.column_stack([x, np.ones(len(x))])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = probability(x @ weights)
        change = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (y - p) - penalty * weights)
        weights += change
        if np.abs(change).max() < 1e-6:
            break
    return weights


class Presence:
    """Which documents hold which words, as pairs of document and word numbers."""

    def __init__(self, lists: Sequence[Sequence[str]]):
        sizes = np.array([len(x) for x in lists], np.int64)
        self.documents = np.repeat(np.arange(len(lists)), sizes)
        self.codes, self.names = pd.factorize(np.array([w for x in lists for w in x], dtype=object))
        self.count = len(lists)

    def telling(self, y: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Word numbers whose presence among ``rows`` departs most from chance for ``y`` (chi-squared)."""
        inside = np.zeros(self.count, bool)
        inside[rows] = True
        here = inside[self.documents]
        codes, positive = self.codes[here], y[self.documents[here]]
        n = np.bincount(codes, minlength=len(self.names))
        with_positive = np.bincount(codes, weights=positive, minlength=len(self.names))
        share = y[rows].mean() if len(rows) else 0.0
        expected = n * share
        chi = (with_positive - expected) ** 2 / np.maximum(expected * (1 - share), 1e-9)
        chi[n < LEAST_DOCUMENTS] = 0
        best = np.argsort(-chi, kind="stable")[:FEATURES]
        return best[chi[best] > 0]

    def matrix(self, chosen: np.ndarray) -> np.ndarray:
        column = np.full(len(self.names), -1)
        column[chosen] = np.arange(len(chosen))
        out, at = np.zeros((self.count, len(chosen))), column[self.codes]
        out[self.documents[at >= 0], at[at >= 0]] = 1
        return out


def fit_chain(lists: Sequence[Sequence[str]], labels: pd.DataFrame) -> list[Link]:
    """One link per column of ``labels`` (0 or 1), in order, from each document's distinct words.

    Without any document of a category, or any document at all, its model is a constant near zero.
    """
    presence, links = Presence(lists), []
    fold = np.random.default_rng(3).permutation(len(lists)) % FOLDS
    earlier = np.zeros((len(lists), 0))
    for category in labels.columns:
        y = labels[category].to_numpy(np.float64)
        if not y.any():
            links.append(Link(category, [], np.append(np.zeros(earlier.shape[1]), -30.0)))
            earlier = np.column_stack([earlier, np.zeros(len(lists))])
            continue

        def fitted(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            chosen = presence.telling(y, rows)
            x = np.column_stack([presence.matrix(chosen), earlier])
            return chosen, logistic(x[rows], y[rows]), x

        unseen = np.zeros(len(lists))
        for k in range(FOLDS):
            _, weights, x = fitted(np.flatnonzero(fold != k))
            unseen[fold == k] = probability(x[fold == k] @ weights[:-1] + weights[-1])
        chosen, weights, _ = fitted(np.arange(len(lists)))
        links.append(Link(category, [presence.names[c] for c in chosen], weights))
        earlier = np.column_stack([earlier, unseen])
    return links


def train(docs: DataFrame, labels: DataFrame, categories: Sequence[str], sample: int = SAMPLE) -> list[Link]:
    """Fit a chain on at most ``sample`` of the documents that ``labels`` covers.

    ``labels`` has ``doc_id`` and a 0/1 column per category; rows with a NULL
    are left out.  Which rows are drawn depends on their ids alone.  Of rows
    that repeat an id one counts, and without any rows nothing is flagged.
    """
    drawn = labels.select("doc_id", *categories).dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    own_words = F.array_distinct(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}]+"))
    own_words = F.filter(own_words, lambda w: w != "")
    beginnings = F.transform(own_words, lambda w: F.concat(F.substring(w, 1, BEGINNING), F.lit("-")))
    rows = docs.select("doc_id", F.concat(own_words, F.array_distinct(beginnings)).alias("own_words")).join(F.broadcast(drawn), "doc_id").toArrow().to_pandas()
    rows = rows.drop_duplicates("doc_id").sort_values("doc_id", ignore_index=True)
    return fit_chain(rows["own_words"].tolist(), rows[list(categories)])


def predictions(text: Column, chain: list[Link]) -> Column:
    """Struct with the probability of every category; a text without words gets each model's constant."""
    kind = T.StructType([T.StructField(link.category, T.DoubleType()) for link in chain])
    names = sorted({w for link in chain for w in link.words})
    at = {w: i for i, w in enumerate(names)}
    tables_of_weights = np.zeros((len(names), len(chain)))
    for k, link in enumerate(chain):
        tables_of_weights[[at[w] for w in link.words], k] = link.weights[:len(link.words)]

    @F.arrow_udf(kind)
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = pa.array(names, pa.large_string())
        for batch in batches:
            parts = [np.zeros((0, len(chain)))]
            for texts in words.slices(batch):
                found, counts = words.split(texts, NOT_LETTERS)
                beginnings = pc.binary_join_element_wise(
                    pc.utf8_slice_codeunits(found, 0, BEGINNING), *[pa.scalar(x, pa.large_string()) for x in ("-", "")])
                code = np.concatenate([
                    pc.fill_null(pc.index_in(x, value_set=known), -1).to_numpy(zero_copy_only=False).astype(np.int64)
                    for x in (found, beginnings)])
                row = np.tile(np.repeat(np.arange(len(counts)), counts), 2)
                once = np.unique(row[code >= 0] * max(len(names), 1) + code[code >= 0])
                row, code = np.divmod(once, max(len(names), 1))
                scores = np.zeros((len(counts), len(chain)))
                np.add.at(scores, row, tables_of_weights[code])
                for k, link in enumerate(chain):
                    rest = link.weights[len(link.words):]
                    scores[:, k] = probability(scores[:, k] + scores[:, :k] @ rest[:-1] + rest[-1])
                parts.append(scores)
            yield pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(parts).T.copy()], kind.names)

    return predicted.asNondeterministic()(text)


def classify(docs: DataFrame, chain: list[Link], threshold: float = 0.3) -> DataFrame:
    """``doc_id``, each category's probability, and ``flagged``: whether the last one exceeds ``threshold``.

    Repeated rows are judged alike, and an empty table gives an empty one.
    """
    scored = docs.select("doc_id", predictions(F.col("text"), chain).alias("p"))
    return scored.select("doc_id", "p.*", (F.col("p")[chain[-1].category] > threshold).alias("flagged"))
