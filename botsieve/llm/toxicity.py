"""Finds toxic words and toxic documents with a linear-chain conditional random field.

Every word of a text is clean or toxic. Its features are the word itself and its
beginnings, so inflected forms of a known stem count too; the state of the word before it
also bears on it. Labels exist for documents only: in a clean document all words are
labelled clean, and a toxic document is one in which at least one word is toxic. The
score of a document is the probability of just that, and the spans are the words that are
likelier toxic than not.

Both passes over the chain (from the end, then from the start) are chains of small linear
maps. They run on all texts of a batch at once and take equally long whether the words
lie in many short texts or in one long one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.llm import textbytes as tb
from botsieve.llm.quality import held_out
from botsieve.sources.tables import read_table

BEGINNINGS = (4, 5, 6, 7, 8)    # bytes of a word's beginning that make a feature, if the word is longer
_STEPS = 128                    # words that the parallel chains advance by

#: Bytes that are no part of a word: all ASCII characters but letters.
BETWEEN = np.ones(256, bool)
BETWEEN[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = False


def word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Features (one row per word, 0 where a beginning is missing), start, end and text number of every word."""
    starts, ends, owner = tb.words(data, offsets, BETWEEN)
    sums = tb.prefix_sums(tb.FOLDED[0][data], 0)
    columns = [tb.span_hashes(sums, starts, ends, 0)]
    for n in BEGINNINGS:
        beginning = tb.span_hashes(sums, starts, np.minimum(starts + n, ends), 0) ^ np.uint64(n)
        columns.append(np.where(ends - starts > n, beginning, np.uint64(0)))
    return np.column_stack(columns), starts, ends, owner


def chain(maps: np.ndarray, first: float) -> np.ndarray:
    """All values x[i] = (a x[i-1] + b) / (c x[i-1] + d), where maps[:, i] is (a, b, c, d) and x[-1] is ``first``."""
    n = maps.shape[1]
    columns = -(-n // _STEPS)
    steps = np.tile(np.array([1.0, 0, 0, 1])[:, None], columns * _STEPS)
    steps[:, :n] = maps
    steps = np.ascontiguousarray(steps.reshape(4, columns, _STEPS).transpose(2, 0, 1))
    a, b, c, d = steps[0]
    for e, f, g, h in steps[1:]:
        a, b, c, d = e * a + f * c, e * b + f * d, g * a + h * c, g * b + h * d
        size = np.maximum(c + d, 1e-300)
        a, b, c, d = a / size, b / size, c / size, d / size
    x, begin = first, []
    for e, f, g, h in zip(a.tolist(), b.tolist(), c.tolist(), d.tolist()):
        begin.append(x)
        x = (e * x + f) / (g * x + h)
    x, out = np.array(begin), np.empty((_STEPS, columns))
    for k, (e, f, g, h) in enumerate(steps):
        x = out[k] = (e * x + f) / (g * x + h)
    return out.T.ravel()[:n]


@dataclass(frozen=True)
class ToxicWords:
    """The fitted field: known features (sorted hashes) with their weights, and two transitions."""
    features: np.ndarray
    weights: np.ndarray
    from_clean: float
    from_toxic: float

    def evidence(self, features: np.ndarray) -> np.ndarray:
        """How much the features of each word speak for toxic."""
        if not len(self.features):
            return np.zeros(len(features))
        at = np.minimum(np.searchsorted(self.features, features), len(self.features) - 1)
        return np.where(self.features[at] == features, self.weights[at], 0.0).sum(1)


def posterior(evidence: np.ndarray, owner: np.ndarray, from_clean: float,
              from_toxic: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every word: probability of toxic, of toxic after a clean word, and of toxic after a toxic word."""
    if not len(evidence):
        return np.zeros(0), np.zeros(0), np.zeros(0)
    evidence = np.clip(evidence, -30, 30)
    after_clean, after_toxic = np.exp(evidence + from_clean), np.exp(evidence + from_toxic)
    starts = np.concatenate([[True], owner[1:] != owner[:-1]])
    one = np.ones(len(evidence))
    back = np.stack([np.where(starts, 0, after_toxic), one, np.where(starts, 0, after_clean), one])
    ahead = np.concatenate([chain(back[:, :0:-1], 1.0)[::-1], [1.0]])     # what follows: odds of toxic to clean
    u, v = after_clean * ahead, after_toxic * ahead
    u, v = u / (1 + u), v / (1 + v)
    toxic = chain(np.stack([np.where(starts, 0, v - u), u, 0 * one, one]), 0.0)
    return toxic, u, v


def toxic_odds(after_clean: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """Probability that at least one word of each text is toxic."""
    return -np.expm1(np.bincount(owner, np.log1p(-np.minimum(after_clean, 1 - 1e-12)), texts))


def fit_toxic_words(texts: pa.Array, labels: np.ndarray, passes: int = 8, batch: int = 64, rate: float = 0.1,
                    decay: float = 1e-5, least_texts: int = 3, hidden: float = 0.6) -> ToxicWords:
    """Fit the field to texts labelled 1 (toxic) or 0, by stochastic gradient steps on the documents' likelihood.

    Each step hides a share of all words (``hidden``): toxic texts often hold several toxic
    words, and each must be learnt without leaning on the others. Features of fewer than
    ``least_texts`` toxic texts are left out. Without texts of both
    labels, no word is known and every text scores low.
    """
    none = ToxicWords(np.zeros(0, np.uint64), np.zeros(0), -12.0, -12.0)
    if len(labels) == 0 or labels.min() == labels.max():
        return none
    data, offsets = tb.text_bytes(texts)

    def features(chosen: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for i, j in tb.slices(offsets):
            found, _, _, owner = word_features(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
            inside = chosen[i:j][owner]
            yield found[inside], owner[inside] + i

    seen_in = [pa.table({"feature": found.ravel(), "text": np.repeat(owner, found.shape[1])}).group_by(["feature", "text"]).aggregate([])
               for found, owner in features(labels > 0)]
    known, count = np.unique(np.array(pa.concat_tables(seen_in)["feature"]), return_counts=True)
    known = known[(count >= least_texts) & (known > 0)]
    if not len(known):
        return none
    parts = []
    for found, owner in features(labels >= 0):
        at = np.minimum(np.searchsorted(known, found), len(known) - 1)
        parts.append((np.where(known[at] == found, at, len(known)).astype(np.int32), owner.astype(np.int32), found[:, 0].copy()))
    place, owner, word = (np.concatenate(c) for c in zip(*parts))       # the last weight stays 0
    del parts
    first = np.searchsorted(owner, np.arange(len(labels) + 1))
    state = np.zeros(len(known) + 3)
    state[-2:] = -6.0, -4.0
    mean, square, step = np.zeros_like(state), np.zeros_like(state), 0
    rng = np.random.default_rng(11)
    for _ in range(passes):
        order = rng.permutation(len(labels))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            rows = np.concatenate([np.arange(first[i], first[i + 1]) for i in chosen])
            local = np.repeat(np.arange(len(chosen)), first[chosen + 1] - first[chosen])
            seen = (word[rows] * rng.integers(1, 1 << 63, dtype=np.uint64) >> np.uint64(40)) / 2 ** 24 >= hidden
            evidence = state[place[rows]].sum(1) * seen
            toxic, u, v = posterior(evidence, local, *state[-2:])
            clean = 1 - toxic_odds(u, local, len(chosen))
            push = np.where(labels[chosen] > 0, np.minimum(clean / np.maximum(1 - clean, 1e-6), 1e3), -1.0)[local] / len(chosen)
            before = np.where(np.concatenate([[True], local[1:] != local[:-1]])[:len(local)], 0, np.roll(toxic, 1))
            slope = np.bincount(place[rows].ravel(), np.repeat(push * toxic * seen, place.shape[1]), len(state))
            slope[-3:] = 0, (push * (1 - before) * u).sum(), (push * before * v).sum()
            slope[:-3] -= decay * state[:-3]
            step += 1
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
            state += rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
            state[-3] = 0
    return ToxicWords(known, state[:-3], float(state[-2]), float(state[-1]))


def _spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, owner: np.ndarray, offsets: np.ndarray,
           toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, first and last character (exclusive) and highest probability of each run of toxic words."""
    at = np.flatnonzero(toxic > 0.5)
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) > 1) | (np.diff(owner[at]) > 0)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at))[:len(first)] - 1
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    text = owner[at[first]]
    begin = chars[offsets[text]]
    return (text, chars[starts[at[first]]] - begin, chars[ends[at[last]]] - begin,
            np.maximum.reduceat(toxic[at], first) if len(at) else np.zeros(0))


def tag_texts(model: ToxicWords, texts: pa.Array) -> pa.Array:
    """For each text the probability that it is toxic and its toxic spans."""
    data, offsets = tb.text_bytes(texts)
    scores, counts, spans = [np.zeros(0)], [np.zeros(0, int)], []
    for i, j in tb.slices(offsets):
        part, at = data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
        features, starts, ends, owner = word_features(part, at)
        toxic, after_clean, _ = posterior(model.evidence(features), owner, model.from_clean, model.from_toxic)
        scores.append(toxic_odds(after_clean, owner, j - i))
        found = _spans(part, starts, ends, owner, at, toxic)
        counts.append(np.bincount(found[0], minlength=j - i))
        spans.append(found[1:])
    begin, end, odds = (np.concatenate(c) for c in zip(*spans)) if spans else (np.zeros(0, int),) * 3
    fields = [pa.array(begin, pa.int32()), pa.array(end, pa.int32()), pa.array(odds, pa.float64())]
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate(scores)),
         tb.list_array(pa.StructArray.from_arrays(fields, ["start", "end", "probability"]), np.concatenate(counts))],
        ["score", "spans"])


def toxic_tags(model: ToxicWords):
    """Column function: score and spans (start, end, probability) of a text, positions in characters from 0."""
    @F.arrow_udf("score double, spans array<struct<start: int, end: int, probability: double>>")
    def tags(texts: pa.Array) -> pa.Array:
        return tag_texts(model, texts)
    return tags


def train_toxic_words(docs: DataFrame, labels: DataFrame, sample_rows: int = 8_000, most_chars: int = 20_000,
                      id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicWords:
    """Fit the field to at most ``sample_rows`` labelled documents of at most ``most_chars`` characters.

    Both bounds hold for training only. The sample is the rows with the smallest hash of
    their id, so it is the same each time. Rows with a null id or label and held-out
    documents take no part.
    """
    sample = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
              .where("id is not null and label is not null").where(~held_out(F.col("id"))).distinct()
              .orderBy(F.xxhash64("id"), "id", "label").limit(sample_rows))
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body")).where(F.length("body") <= most_chars)
            .join(F.broadcast(sample), "id").toArrow())        # at most sample_rows ids
    rows = rows.sort_by([("id", "ascending"), ("label", "ascending")])
    return fit_toxic_words(rows["body"].combine_chunks(), np.array(rows["label"]))


def tag_documents(docs: DataFrame, model: ToxicWords, threshold: float = 0.5,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tag whole texts: id, score (0 to 1, higher is likelier toxic), spans and predicted (score >= threshold).

    Texts without words, empty and null ones included, score 0 and have no spans. Each
    input row gives one row, so repeated rows repeat.
    """
    tagged = docs.select(F.col(id_col), toxic_tags(model)(F.col(text_col)).alias("tags"))
    return tagged.select(id_col, "tags.score", "tags.spans", (F.col("tags.score") >= threshold).cast("int").alias("predicted"))


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score and the toxic spans of every document, from a model fitted to the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = train_toxic_words(docs, read_table(spark, folder, "labels"))
    tagged = tag_documents(docs, model)
    return tagged.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted", "spans")
