"""Text quality scores from a generalised additive model with pairwise terms.

The model adds up lookup tables: one per text feature and one per chosen pair
of features. Training visits the features in turn, again and again; each
visit fits a shallow tree of that one feature to the current residuals and
adds a small step of it to the feature's table. The pairs that explain most
of what is left then get tables of their own in the same way. A score is the
logistic function of the sum of the looked-up values, computed for a whole
batch at once.

Features come from the text alone (shares of kinds of characters, repeated
words, lengths) and are computed on flat byte arrays inside the tasks. Scoring
is one pass over the table without a shuffle. Only feature rows of a bounded
sample of labelled documents (``max_rows``) reach the driver for training.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from larder.llm.text_arrays import (
    SPACE,
    line_spans,
    mix,
    span_hashes,
    text_slices,
    utf8,
    word_spans,
)

FEATURES = (
    "log_words",
    "word_length",
    "distinct_words",
    "repeated_neighbours",
    "distinct_pairs",
    "symbols",
    "bars",
    "exclamations",
    "capitals",
    "digits",
    "stops",
    "line_words",
)

_KINDS = {
    "symbols": b"#$%&*@^~_=+<>\\{}[]",
    "bars": b"|",
    "exclamations": b"!",
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "stops": b".,;:?",
}


def text_features(array: pa.Array) -> np.ndarray:
    """One row of :data:`FEATURES` per text; null and empty texts give zeros."""
    data, offsets = utf8(array)
    starts, ends, first = word_spans(data, offsets, ~SPACE)
    hashes = span_hashes(data, starts, ends)
    words = np.diff(first)
    some = np.maximum(words, 1)
    solid = np.diff(np.concatenate(([0], np.cumsum(~SPACE[data])))[offsets])
    columns = {
        "log_words": np.log1p(words),
        "word_length": solid / some,
        "line_words": words / np.diff(line_spans(data, offsets)[2]),
    }
    for name, characters in _KINDS.items():
        table = np.zeros(256, bool)
        table[list(characters)] = True
        counts = np.diff(np.concatenate(([0], np.cumsum(table[data])))[offsets])
        columns[name] = counts / np.maximum(solid, 1)
    row = np.repeat(np.arange(len(words)), words)
    neighbours = (row[1:] == row[:-1]) if len(row) else np.zeros(0, bool)
    same = neighbours & (hashes[1:] == hashes[:-1])
    columns["repeated_neighbours"] = np.bincount(row[1:][same], minlength=len(words)) / some
    pairs = hashes[1:] * np.uint64(3) + hashes[:-1]
    columns["distinct_words"] = _distinct(hashes, row, len(words)) / some
    columns["distinct_pairs"] = _distinct(pairs[neighbours], row[1:][neighbours], len(words)) / some
    return np.column_stack([columns[name] for name in FEATURES]).astype(np.float64)


def _distinct(values: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """Distinct values per row."""
    keys = mix(values + row.astype(np.uint64))
    keyed = np.unique(keys, return_index=True)[1]
    return np.bincount(row[keyed], minlength=rows)


@dataclass
class AdditiveModel:
    """Cut points and lookup tables; a missing pair table means no pairs were chosen."""

    intercept: float
    cuts: list[np.ndarray]
    tables: list[np.ndarray]
    pair_cuts: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray]]

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each feature row."""
        total = np.full(len(features), self.intercept)
        for column, (cuts, table) in enumerate(zip(self.cuts, self.tables, strict=True)):
            total += table[np.searchsorted(cuts, features[:, column], "right")]
        coarse = [np.searchsorted(c, features[:, i], "right") for i, c in enumerate(self.pair_cuts)]
        for a, b, table in self.pairs:
            total += table[coarse[a], coarse[b]]
        return 1.0 / (1.0 + np.exp(-total))


def _quantile_cuts(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1]))


def _tree_step(gradient: np.ndarray, hessian: np.ndarray, splits: int) -> np.ndarray:
    """Leaf values per bin of a tree with up to ``splits`` greedy cuts over ordered bins."""
    g, h = np.concatenate(([0.0], np.cumsum(gradient))), np.concatenate(([0.0], np.cumsum(hessian)))
    leaves = [(0, len(gradient))]

    def gain(lo: int, hi: int) -> tuple[float, int]:
        if hi - lo < 2:
            return 0.0, lo
        at = np.arange(lo + 1, hi)
        left_g, left_h = g[at] - g[lo], h[at] - h[lo]
        right_g, right_h = g[hi] - g[at], h[hi] - h[at]
        worth = left_g**2 / (left_h + 1) + right_g**2 / (right_h + 1)
        worth -= (g[hi] - g[lo]) ** 2 / (h[hi] - h[lo] + 1)
        best = int(np.argmax(worth))
        return float(worth[best]), int(at[best])

    for _ in range(splits):
        worth, at, leaf = max((*gain(*leaf), leaf) for leaf in leaves)
        if worth <= 1e-9:
            break
        leaves.remove(leaf)
        leaves += [(leaf[0], at), (at, leaf[1])]
    values = np.zeros(len(gradient))
    for lo, hi in leaves:
        values[lo:hi] = (g[hi] - g[lo]) / (h[hi] - h[lo] + 1)
    return values


def fit(
    features: np.ndarray,
    labels: np.ndarray,
    rounds: int = 200,
    rate: float = 0.1,
    bins: int = 64,
    splits: int = 3,
    pairs: int = 6,
    pair_bins: int = 8,
) -> AdditiveModel:
    """Train on labelled feature rows; with no rows every score is one half."""
    if not len(labels):
        empty = [np.zeros(0)] * len(FEATURES)
        return AdditiveModel(0.0, empty, [np.zeros(1)] * len(FEATURES), empty, [])
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = AdditiveModel(
        float(np.log(share / (1 - share))),
        [_quantile_cuts(column, bins) for column in features.T],
        [],
        [_quantile_cuts(column, pair_bins) for column in features.T],
        [],
    )
    binned = [np.searchsorted(c, features[:, i], "right") for i, c in enumerate(model.cuts)]
    model.tables = [np.zeros(len(c) + 1) for c in model.cuts]
    total = np.full(len(labels), model.intercept)

    def residuals() -> tuple[np.ndarray, np.ndarray]:
        p = 1.0 / (1.0 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(rounds):
        for table, cells in zip(model.tables, binned, strict=True):
            gradient, hessian = residuals()
            step = rate * _tree_step(
                np.bincount(cells, gradient, len(table)),
                np.bincount(cells, hessian, len(table)),
                splits,
            )
            table += step
            total += step[cells]

    coarse = [np.searchsorted(c, features[:, i], "right") for i, c in enumerate(model.pair_cuts)]
    widths = [len(c) + 1 for c in model.pair_cuts]
    gradient, hessian = residuals()

    def cell_sums(a: int, b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        cells = coarse[a] * widths[b] + coarse[b]
        n = widths[a] * widths[b]
        return cells, np.bincount(cells, gradient, n), np.bincount(cells, hessian, n)

    worth = {}
    for a in range(len(widths)):
        for b in range(a + 1, len(widths)):
            _, g, h = cell_sums(a, b)
            worth[a, b] = float((g**2 / (h + 5)).sum())
    chosen = sorted(worth, key=lambda pair: (-worth[pair], pair))[:pairs]
    model.pairs = [(a, b, np.zeros((widths[a], widths[b]))) for a, b in chosen]
    for _ in range(rounds // 4):
        for a, b, table in model.pairs:
            gradient, hessian = residuals()
            cells, g, h = cell_sums(a, b)
            # One tree per row of cells: a cut of the first feature, then of the second.
            shape = table.shape
            step = rate * np.stack(
                [
                    _tree_step(x, y, 1)
                    for x, y in zip(g.reshape(shape), (h + 4 / shape[1]).reshape(shape), strict=True)
                ]
            )
            table += step
            total += step.ravel()[cells]
    return model


def training_rows(docs: DataFrame, labels: DataFrame, max_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Feature rows and labels of at most ``max_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1; other rows are ignored).
    Beyond ``max_rows`` the rows with the smallest hash of ``doc_id`` are
    taken, so the sample is the same on every run.
    """
    chosen = (
        labels.filter(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull())
        .select("doc_id", F.col("label").cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(max_rows)
    )
    # The sample has at most max_rows narrow rows, so it is safe to broadcast.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def features(batches):
        for part in text_slices(batches):
            flat = text_features(part.column("text")).ravel()
            rows = pa.FixedSizeListArray.from_arrays(pa.array(flat), len(FEATURES))
            yield pa.RecordBatch.from_arrays(
                [part.column("label"), rows.cast(pa.list_(pa.float64()))], names=["label", "features"]
            )

    rows = texts.select("text", "label").mapInArrow(features, "label double, features array<double>")
    table = rows.toArrow()
    flat = table.column("features").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    matrix = flat.reshape(-1, len(FEATURES))
    target = table.column("label").to_numpy()
    order = np.lexsort((target, *matrix.T))  # rows arrive in any order; sums must not
    return matrix[order], target[order]


def train_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> AdditiveModel:
    """Fit the model to documents (``doc_id``, ``text``) and their labels."""
    return fit(*training_rows(docs, labels, max_rows))


def score_quality(docs: DataFrame, model: AdditiveModel, column: str = "score") -> DataFrame:
    """Add each text's quality score, 0 to 1, as ``column``; other columns stay.

    Null and empty texts get the score of a text without words. Rows are
    neither dropped nor merged, however often they repeat. A column already
    named ``column`` is replaced.
    """
    kept = docs.drop(column)
    schema = StructType([*kept.schema.fields, StructField(column, DoubleType())])
    names = schema.names

    def score(batches):
        for part in text_slices(batches):
            scores = pa.array(model.score(text_features(part.column("text"))))
            yield pa.RecordBatch.from_arrays([*part.columns, scores], names=names)

    return kept.mapInArrow(score, schema)
