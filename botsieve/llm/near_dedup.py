"""Finds groups of near-duplicate documents with an LSH forest over MinHash signatures.

1. Each document becomes a set of word shingles, of which a digest and a signature are
   kept. Documents with equal sets are one node from here on.
2. Every tree of the forest sorts the nodes by its own order of the signature. Nodes that
   share a tree's first four values form a region, however crowded it is. Inside it,
   neighbours by longest common prefix are compared first, then any nodes still apart with
   each other. Similar signatures make a candidate cluster, and so does a very large region.
3. Clusters are checked on the full shingle sets. A cluster too large for one task is cut
   into blocks, and each pair of blocks is checked on its own.

Estimates only ever propose; a link counts only after the exact check.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.llm import textbytes as tb
from botsieve.llm.components import connected_components
from botsieve.session import cut_lineage
from botsieve.sources.tables import read_table

TREES, DEPTH = 24, 4            # a pair of similarity 0.8 misses all trees 3 times in a million
LARGE_REGION = 5_000            # beyond this, a region is one candidate cluster without a look inside
BLOCK_SHINGLES = 2_000_000      # shingles of one block of a cluster
_U = np.uint64
_FACTORS = np.random.default_rng(11).integers(0, 1 << 31, (2, TREES * DEPTH), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per slice of texts: hashes of the distinct shingles, text by text, and where each text's start.

    Words are runs without white space, A-Z in lower case. A text with fewer than
    ``size`` words has one shingle, all its words; one without words has none.
    """
    data, offsets = tb.text_bytes(texts)
    for i, j in tb.slices(offsets):
        part, at = data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
        starts, ends, owner = tb.words(part, at)
        word = tb.span_hashes(tb.prefix_sums(tb.FOLDED[0][part], 0), starts, ends, 0)
        first = np.searchsorted(owner, np.arange(j - i + 1))
        many = np.diff(first)
        sums = tb.prefix_sums(word, 1)
        begin = np.repeat(first[:-1], np.where(many >= size, many - size + 1, many > 0))
        count = np.where(many >= size, many - size + 1, many > 0)
        edge = np.concatenate([[0], np.cumsum(count)])
        begin = begin + np.arange(len(begin)) - np.repeat(edge[:-1], count)
        shingles = tb.span_hashes(sums, begin, begin + np.minimum(size, np.repeat(many, count)), 1)
        sets = [np.unique(shingles[a:b]) for a, b in zip(edge, edge[1:])]
        yield np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])])


def shingle_summary(size: int):
    """Column function: number of shingles, digest of the set, and signature (16 bits a value)."""
    @F.arrow_udf("struct<n: long, digest: binary, signature: binary>")
    def summary(texts: pa.Array) -> pa.Array:
        count, digest, signature = [], [], []
        for values, at in shingle_sets(texts, size):
            n = np.diff(at)
            full = np.flatnonzero(n)
            least = np.zeros((len(n), TREES * DEPTH), np.uint32)
            one = np.zeros(len(n), np.uint64)
            two = np.zeros(len(n), np.uint64)
            if len(full):
                begin = at[:-1][full]
                one[full] = np.add.reduceat(values * _U(0x9E3779B97F4A7C15), begin)
                two[full] = np.add.reduceat(tb.mixed(values + _U(1)), begin)
                short = (values >> _U(32)).astype(np.uint32)
                low = values.astype(np.uint32)
                for k, (a, b) in enumerate(_FACTORS.T):
                    least[full, k] = np.minimum.reduceat(short * a + low * b, begin)
            bits = ((least * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype("<u2")
            count.append(n)
            digest += tb.digests(one, two).to_pylist()
            signature += [row.tobytes() for row in bits]
        n = np.concatenate(count) if count else np.zeros(0, np.int64)
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(digest, pa.binary()),
                                           pa.array(signature, pa.binary())], ["n", "digest", "signature"])
    return summary


def _signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u2").reshape(-1, TREES * DEPTH)


def regions():
    """Column function: by tree, the region in which a signature lies at the trees' least depth."""
    @F.arrow_udf("array<long>")
    def keys(signatures: pa.Array) -> pa.Array:
        values = _signatures(signatures).reshape(-1, TREES, DEPTH).astype(np.uint64)
        packed = values[:, :, 0]
        for k in range(1, DEPTH):
            packed = packed << _U(16) | values[:, :, k]
        keys = tb.mixed(packed + np.arange(TREES, dtype=np.uint64) * _U(0xD6E8FEB86659FD93))
        return tb.list_array(pa.array(keys.ravel().view(np.int64)), np.full(len(keys), TREES))
    return keys


def linked_by_group(rows: DataFrame, key: str, work: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Bring rows of one key into one task and return the links (a, b) that ``work`` finds in a task's rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if len(b)]
        if held:
            found = work(pa.Table.from_batches(held))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], ["a", "b"])
    return rows.repartition(key).mapInArrow(run, "a long, b long")


def _spread(linked_to: Callable[[int, np.ndarray], np.ndarray], n: int) -> np.ndarray:
    """Components of n items; ``linked_to(item, others)`` tells which others an item is linked to."""
    label, apart = np.full(n, -1), np.arange(n)
    while len(apart):
        label[apart[0]] = apart[0]
        queue, root = [apart[0]], apart[0]
        apart = apart[1:]
        while queue and len(apart):
            near = linked_to(queue.pop(), apart)
            label[apart[near]] = root
            queue += apart[near].tolist()
            apart = apart[~near]
    return label


def _candidate_links(least_share: float):
    def links(table: pa.Table) -> tuple:
        region, node = np.array(table["region"]), np.array(table["node"])
        values = _signatures(table["signature"].combine_chunks())
        # a tree's order: its own values, which a region shares, then the signature from its start
        order = np.lexsort((*values.T[7::-1], region))
        region, node, values = region[order], node[order], values[order]
        close = (region[1:] == region[:-1]) & ((values[1:] == values[:-1]).mean(1) >= least_share)
        run = np.concatenate([[0], np.cumsum(~close)])
        first = np.flatnonzero(np.concatenate([[True], ~close]))
        a, b = [node], [node[first][run]]
        edge = np.flatnonzero(np.concatenate([[True], region[1:] != region[:-1], [True]]))
        for i, j in zip(edge, edge[1:]):
            if j - i > 2 and run[i] != run[j - 1]:      # some nodes are still apart
                part = values[i:j]
                label = _spread(lambda x, others: (part[others] == part[x]).mean(1) >= least_share, j - i)
                a.append(node[i:j]), b.append(node[i:j][label])
        a, b = np.concatenate(a), np.concatenate(b)
        return a[a != b], b[a != b]
    return links


def _checked_links(percent: int):
    def links(table: pa.Table) -> tuple:
        cluster, node = np.array(table["part"]), np.array(table["node"])
        order = np.argsort(cluster, kind="stable")
        sets = table["shingles"].combine_chunks()
        edge = np.flatnonzero(np.concatenate([[True], np.diff(cluster[order]) != 0, [True]]))
        a, b = [], []
        for i, j in zip(edge, edge[1:]):
            rows = order[i:j]
            own = [np.frombuffer(sets[int(r)].as_buffer(), np.uint64) for r in rows]
            size = np.array([len(s) for s in own])
            codes = np.unique(np.concatenate(own), return_inverse=True)[1]
            at = np.concatenate([[0], np.cumsum(size)])
            marked = np.zeros(codes.max() + 1, np.int64)

            def similar(x: int, others: np.ndarray) -> np.ndarray:
                mine = codes[at[x]:at[x + 1]]
                marked[mine] = 1
                ratio = 100 * np.minimum(size[others], size[x]) >= percent * np.maximum(size[others], size[x])
                near = np.zeros(len(others), bool)
                for k in np.flatnonzero(ratio) if ratio.sum() < 64 else ():
                    o = others[k]
                    both = marked[codes[at[o]:at[o + 1]]].sum()
                    near[k] = 100 * both >= percent * (size[o] + size[x] - both)
                if ratio.sum() >= 64:
                    sums = np.concatenate([[0], np.cumsum(marked[codes])])
                    both = sums[at[others + 1]] - sums[at[others]]
                    near = 100 * both >= percent * (size[others] + size[x] - both)
                marked[mine] = 0
                return near

            label = _spread(similar, len(rows))
            a.append(node[rows]), b.append(node[rows][label])
        a, b = np.concatenate(a), np.concatenate(b)
        return a[a != b], b[a != b]
    return links


def _shingle_column(size: int):
    @F.arrow_udf("binary")
    def shingles(texts: pa.Array) -> pa.Array:
        return pa.array([values[a:b].tobytes() for values, at in shingle_sets(texts, size)
                         for a, b in zip(at, at[1:])], pa.binary())
    return shingles


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents linked by shingle sets with a Jaccard similarity of ``percent`` or more.

    Returns, for each row with an id: the id, n_shingles, component_id (the smallest id
    reachable over links, itself included) and kept (whether that is the row's own id).
    Ids are whole numbers.

    A null text or one without words has no shingles and is linked to nothing. Rows that
    repeat an id count as one document. An empty table gives an empty table.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("body")).where("id is not null")
    summary = cut_lineage(rows.select("id", shingle_summary(shingle_words)("body").alias("s")).select("id", "s.*"), "shingles")
    # equal sets: one node, named by its smallest id
    nodes = cut_lineage(summary.where("n > 0").groupBy("digest")
                        .agg(F.min("id").alias("node"), F.first("signature").alias("signature"), F.first("n").alias("n")), "nodes")
    places = nodes.select("node", F.explode(regions()("signature")).alias("region"))
    crowded = cut_lineage(places.groupBy("region").agg(F.count("*").alias("members"), F.min("node").alias("least"))
                          .where("members > 1"), "regions")
    inside = places.join(crowded, "region")
    looked_into = inside.where(F.col("members") <= LARGE_REGION).select("region", "node").join(
        nodes.select("node", "signature"), "node")
    candidates = linked_by_group(looked_into, "region", _candidate_links(percent / 100 - 0.18)).unionByName(
        inside.where(F.col("members") > LARGE_REGION).select(F.col("node").alias("a"), F.col("least").alias("b")))
    clusters = connected_components(candidates).join(nodes.select("node", "n"), "node")
    sizes = clusters.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    others = F.expr("if(blocks = 1, array(0L), filter(sequence(0L, blocks - 1), k -> k <> block))")
    parts = (clusters.join(sizes, "component").withColumn("block", block)
             .select("node", "component", "block", F.explode(others).alias("other"))
             .select("node", F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other")).alias("part")))
    texts = rows.select(F.col("id").alias("node"), "body")
    sets = texts.join(parts, "node").select("node", "part", _shingle_column(shingle_words)("body").alias("shingles"))
    components = connected_components(linked_by_group(sets.where("length(shingles) > 0"), "part", _checked_links(percent)))
    named = cut_lineage(nodes.select("node", "digest").join(components, "node", "left")
                        .select("digest", F.coalesce("component", "node").alias("component")), "groups")
    own = F.coalesce("component", "id")
    return (summary.select("id", "n", F.when(F.col("n") > 0, F.col("digest")).alias("digest")).join(named, "digest", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), own.alias("component_id"),
                    (own == F.col("id")).alias("kept")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs, and which of each group to keep."""
    return near_duplicate_groups(read_table(spark, folder, "documents").select("doc_id", "text"), shingle_words=2)
