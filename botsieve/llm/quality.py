"""A quality classifier: histogram gradient-boosted trees over document statistics.

Statistics come from the bytes of each whole text. Training uses a bounded sample of
labelled documents (``sample_rows``), of which only the statistics reach the driver.
Trees are complete and lie flattened in arrays, so scoring a batch walks all trees at
once, one numpy step per level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.llm import textbytes as tb
from botsieve.sources.tables import read_table

_KINDS = ("lower", "upper", "digit", "space", "newline", "sentence", "symbol", "other")


def _kind_of_byte() -> np.ndarray:
    kinds = np.full(256, _KINDS.index("other"))
    kinds[33:127] = _KINDS.index("symbol")
    kinds[list(b".,;:!?'\"()-")] = _KINDS.index("sentence")
    kinds[ord("0"):ord("9") + 1] = _KINDS.index("digit")
    kinds[ord("A"):ord("Z") + 1] = _KINDS.index("upper")
    kinds[ord("a"):ord("z") + 1] = _KINDS.index("lower")
    kinds[tb.SPACE] = _KINDS.index("space")
    kinds[0x0A] = _KINDS.index("newline")
    return kinds


KIND = _kind_of_byte()
KIND_MATRIX = np.eye(len(_KINDS))[KIND]


def document_statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text: sizes, character shares, word and repetition shares."""
    data, offsets = tb.text_bytes(texts)
    rows = []
    for i, j in tb.slices(offsets):
        part, at = data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
        n = j - i
        shares = np.array([np.bincount(part[a:b], minlength=256) for a, b in zip(at, at[1:])]) @ KIND_MATRIX
        size = np.maximum(np.diff(at), 1)
        starts, ends, owner = tb.words(part, at)
        count = np.bincount(owner, minlength=n)
        per_word = np.maximum(count, 1)
        hashes = tb.span_hashes(tb.prefix_sums(tb.FOLDED[0][part], 0), starts, ends, 0)
        held = np.sort((owner.astype(np.uint64) << np.uint64(43)) | (hashes >> np.uint64(21)))
        distinct = np.bincount((held[np.diff(held, prepend=~held[:1]) != 0] >> np.uint64(43)).astype(np.int64), minlength=n)
        again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])) + 1
        last = KIND[part[ends - 1]] if len(ends) else np.zeros(0, int)
        tail = np.bincount(owner[last == _KINDS.index("symbol")], minlength=n)
        single = np.bincount(owner[ends - starts == 1], minlength=n)
        rows.append(np.column_stack([
            np.log1p(np.diff(at)), np.log1p(count), shares / size[:, None], np.bincount(owner, ends - starts, n) / per_word,
            distinct / per_word, np.bincount(owner[again], minlength=n) / per_word, tail / per_word, single / per_word,
            shares[:, _KINDS.index("newline")] / per_word]))
    return np.concatenate(rows) if rows else np.zeros((0, 0))


@dataclass(frozen=True)
class BoostedTrees:
    """Complete trees of one depth, flattened: one row per tree, inner nodes level by level."""
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    prior: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        total = np.full(len(rows), self.prior)
        if len(rows) and len(self.leaf):
            trees, inner = np.arange(len(self.leaf)), self.feature.shape[1]
            at = np.zeros((len(rows), len(trees)), np.int64)
            while at[0, 0] < inner:
                right = np.take_along_axis(rows, self.feature[trees, at], 1) > self.threshold[trees, at]
                at = 2 * at + 1 + right
            total = total + self.leaf[trees, at - inner].sum(1)
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, bins: int = 48,
              rate: float = 0.15, smoothing: float = 5.0) -> BoostedTrees:
    """Fit boosted trees to logistic loss, choosing splits on histograms of binned statistics.

    Without rows the model answers 0.5; with one label only, close to that label.
    """
    inner = 2 ** depth - 1
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if len(rows) == 0 or labels.min() == labels.max():
        return BoostedTrees(np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)), prior)
    cuts = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(cuts[:, f], rows[:, f], "left") for f in range(rows.shape[1])], 1)
    width = rows.shape[1] * bins
    cell = binned + np.arange(rows.shape[1]) * bins
    total = np.full(len(rows), prior)
    features, thresholds, leaves = [], [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = labels - p, p * (1 - p)
        feature, threshold = np.zeros(inner, int), np.full(inner, np.inf)
        node = np.zeros(len(rows), int)
        for level in range(depth):
            first, n = 2 ** level - 1, 2 ** level
            place = ((node - first)[:, None] * width + cell).ravel()
            sums = [np.cumsum(np.bincount(place, np.repeat(v, rows.shape[1]), n * width).reshape(n, -1, bins), 2)
                    for v in (gradient, weight)]
            left_g, left_w = sums
            all_g, all_w = left_g[:, :, -1:], left_w[:, :, -1:]
            gain = (left_g ** 2 / (left_w + smoothing) + (all_g - left_g) ** 2 / (all_w - left_w + smoothing)
                    - all_g ** 2 / (all_w + smoothing))[:, :, :-1].reshape(n, -1)
            best = gain.argmax(1)
            split = gain[np.arange(n), best] > 1e-9
            f, cut = best // (bins - 1), best % (bins - 1)
            feature[first:first + n] = f
            threshold[first:first + n] = np.where(split, cuts[cut, f], np.inf)
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > threshold[node])
        leaf = rate * np.bincount(node - inner, gradient, inner + 1) / (np.bincount(node - inner, weight, inner + 1) + smoothing)
        total += leaf[node - inner]
        features.append(feature), thresholds.append(threshold), leaves.append(leaf)
    return BoostedTrees(np.array(features), np.array(thresholds), np.array(leaves), prior)


def statistics_column():
    """Column function: a text's statistics as an array."""
    @F.arrow_udf("array<double>")
    def statistics(texts: pa.Array) -> pa.Array:
        rows = document_statistics(texts)
        return tb.list_array(pa.array(rows.ravel()), np.full(len(rows), rows.shape[1]))
    return statistics


def quality_score(model: BoostedTrees):
    """Column function: the model's probability that a text is of good quality."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(document_statistics(texts)), pa.float64())
    return score


def held_out(id_column):
    """True for the fifth of documents that training never sees."""
    return F.crc32(id_column.cast("string")) % 5 == 0


def train_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000,
                        id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> BoostedTrees:
    """Fit the classifier to labelled documents, at most ``sample_rows`` of them.

    The sample is the rows with the smallest hash of their id, so it is the same each
    time. Rows with a null id or label and held-out documents take no part.
    """
    sample = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
              .where("id is not null and label is not null").where(~held_out(F.col("id"))).distinct()
              .orderBy(F.xxhash64("id"), "id", "label").limit(sample_rows))
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
            .join(F.broadcast(sample), "id")        # at most sample_rows ids
            .select("id", "label", statistics_column()("body").alias("statistics")).toArrow())
    rows = rows.sort_by([("id", "ascending"), ("label", "ascending")])
    features = np.array(rows["statistics"].combine_chunks().flatten())
    return fit_trees(features.reshape(len(rows), -1) if len(rows) else np.zeros((0, 1)), np.array(rows["label"]))


def score_documents(docs: DataFrame, model: BoostedTrees, threshold: float = 0.3,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score whole texts: id, score (0 to 1, higher is better) and predicted (score >= threshold).

    Empty and null texts get the score of a text of no characters. Each input row gives
    one row, so repeated rows repeat.
    """
    scored = docs.select(F.col(id_col), quality_score(model)(F.col(text_col)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, from a model fitted to the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = train_quality_model(docs, read_table(spark, folder, "labels"))
    scored = score_documents(docs, model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
