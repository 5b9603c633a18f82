"""Near-duplicate documents by fast similarity sketching, banding and exact verification.

Every distinct shingle of a document is thrown into one of ``COORDINATES`` bins
in rounds of fresh hashes; a bin keeps its smallest hash of the first round that
reached it, and after as many rounds as there are bins each remaining bin takes
a value from all shingles, so every coordinate of every sketch is filled. Two
sketches agree in a coordinate with a probability equal to the Jaccard
similarity of the sets.

Bands of ``BAND`` coordinates give candidates: at similarity 0.8 two documents
share no band with a probability below one in a million. Candidates are
confirmed on their full shingle sets. Documents with equal sets count as one
node throughout. Inside a band, nodes are first compared with the band's
best connected node, and then only across groups that no confirmed link has joined
yet, so a large group of copies costs about as many comparisons as it has nodes
while no link between groups is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.llm.components import connected_components
from quillspark.llm.tables import read_corpus, stored
from quillspark.llm.words import chunks, mix, shingles, text_bytes, word_hashes

BAND = 5
NODES_AT_ONCE = 250
COORDINATES = 190
#: Four bits of every coordinate, 16 coordinates to a column, tell how many coordinates two sketches share.
_BITS = [f"s{k}" for k in range(12)]
_KEYS = np.random.default_rng(7).integers(0, 2**63, (2 * COORDINATES + 1, 2), np.uint64) * np.uint64(2) + np.uint64(1)
_EMPTY = np.uint64(2**64 - 1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every text, sorted, and where each text's set begins."""
    hashes, _, _, first = word_hashes(data, offsets)
    runs, begin = shingles(hashes, first, size)
    sets = [np.unique(runs[a:b]) for a, b in zip(begin.tolist(), begin[1:].tolist())]
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), np.append(0, np.cumsum([len(s) for s in sets])).astype(np.int64)


def sketches(sets: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Sketch of every set, one row each; an empty set's row is empty in every coordinate."""
    n = len(begin) - 1
    values = np.full(n * COORDINATES, _EMPTY)
    owner = np.repeat(np.arange(n), np.diff(begin))
    for i in range(2 * COORDINATES):
        hashed = mix(sets * _KEYS[i, 0] + _KEYS[i, 1])
        if i < COORDINATES:
            place = (((hashed >> np.uint64(32)) * np.uint64(COORDINATES)) >> np.uint64(32)).astype(np.int64)
        else:
            place = i - COORDINATES
        place = owner * COORDINATES + place
        open_ = values[place] == _EMPTY
        np.minimum.at(values, place[open_], hashed[open_])
        going = (values.reshape(n, -1) == _EMPTY).any(axis=1)[owner]
        sets, owner = sets[going], owner[going]
        if not len(sets):
            break
    return values.reshape(n, COORDINATES)


def sketch_documents(docs: DataFrame, size: int, id_col: str, text_col: str) -> DataFrame:
    """Columns id, check (of the text), n_shingles, node (hash of the shingle set, null if empty), bands, and four bits of every coordinate."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, 1):
            sets, begin = shingle_sets(*text_bytes(part.column(1)), size)
            counts = np.diff(begin)
            values = sketches(sets, begin)
            sums = np.append(np.uint64(0), np.cumsum(mix(sets ^ _KEYS[-1, 0])))
            node = mix(sums[begin[1:]] - sums[begin[:-1]] + counts.astype(np.uint64)).view(np.int64)
            bands = np.zeros((len(counts), COORDINATES // BAND), np.uint64) + np.arange(COORDINATES // BAND, dtype=np.uint64)
            for k in range(BAND):
                bands = mix(bands * _KEYS[k, 0] + values[:, k::BAND])
            quarter = np.zeros((len(counts), 192), np.uint8)
            quarter[:, :COORDINATES] = mix(values) & np.uint64(15)
            packed = (quarter[:, ::2] << 4 | quarter[:, 1::2]).view(np.int64)
            full = counts > 0
            bands = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(full * bands.shape[1])).astype(np.int32)),
                                             pa.array(bands[full].view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(2), pa.array(counts), pa.array(node, mask=~full), bands,
                 *(pa.array(np.ascontiguousarray(packed[:, k])) for k in range(len(_BITS)))],
                ["id", "check", "n_shingles", "node", "bands", *_BITS])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col, F.xxhash64(text_col)).mapInArrow(
        run, f"id {kind}, check long, n_shingles long, node long, bands array<long>, " + ", ".join(f"{c} long" for c in _BITS))


def _full_sets(texts: DataFrame, size: int) -> DataFrame:
    """Columns node and shingles of each row; ``texts`` has the node and the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, 1):
            sets, begin = shingle_sets(*text_bytes(part.column(1)), size)
            sets = pa.ListArray.from_arrays(pa.array(begin.astype(np.int32)), pa.array(sets.view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column(0), sets], ["node", "shingles"])

    return texts.mapInArrow(run, "node long, shingles array<long>")


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether sizes and sketches of two nodes leave a similarity of ``percent`` hundredths possible.

    The sketches must share at least as many coordinates as two sets of that
    similarity do on average, less five standard deviations.
    """
    same = F.lit(COORDINATES - 16 * len(_BITS))  # places beyond the last coordinate agree always
    for c in _BITS:
        apart = F.col(f"{a}.{c}").bitwiseXOR(F.col(f"{b}.{c}"))
        apart = apart.bitwiseOR(F.shiftrightunsigned(apart, 2))
        apart = apart.bitwiseOR(F.shiftrightunsigned(apart, 1)).bitwiseAND(0x1111111111111111)
        same = same + 16 - F.bit_count(apart)
    agree = percent / 100 + (1 - percent / 100) / 16
    least = COORDINATES * agree - 5 * math.sqrt(COORDINATES * agree * (1 - agree))
    x, y = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    return (100 * F.least(x, y) >= percent * F.greatest(x, y)) & (same >= math.floor(least))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int, label: str) -> DataFrame:
    """The pairs (a, b) of nodes whose full sets reach the similarity."""
    both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b"))
    common = F.size(F.array_intersect("x", "y"))
    return stored(both.where(100 * common >= percent * (F.size("x") + F.size("y") - common)).select("a", "b"), label)


def _grouped(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Nodes with their component, or themselves where they have no link, as g."""
    return nodes.join(components, "node", "left").withColumn("g", F.coalesce("component", "node")).drop("component")


def _across_groups(nodes: DataFrame, clusters: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Remaining links between groups (column g) of one cluster, that is of nodes connected by shared bands.

    Every node outside a cluster's largest group is held against the whole
    cluster, in blocks of ``NODES_AT_ONCE``. Sketches rule out most pairs, and
    the join itself compares the full sets of the others, so it gives links only.
    """
    placed = nodes.join(clusters, "node").withColumnRenamed("component", "cluster")
    sizes = placed.groupBy("cluster", "g").count().groupBy("cluster").agg(
        F.max(F.struct("count", "g"))["g"].alias("largest"),
        F.ceil((F.sum("count") - F.max("count")) / NODES_AT_ONCE).cast("int").alias("blocks")).where("blocks > 0")
    placed = placed.join(sizes, "cluster").join(sets, "node")
    one = placed.where("g != largest").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    all_ = placed.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    # blocks are small already, so they are dealt out here and not split again while the join runs
    one, all_ = (df.repartition("cluster", "block").alias(name) for df, name in ((one, "x"), (all_, "y")))
    common = F.size(F.array_intersect("x.shingles", "y.shingles"))
    same_place = (F.col("x.cluster") == F.col("y.cluster")) & (F.col("x.block") == F.col("y.block"))
    linked = common * (100 + percent) >= percent * (F.col("x.n_shingles") + F.col("y.n_shingles"))
    pairs = one.join(all_, same_place & (F.col("x.g") != F.col("y.g")) & _may_link("x", "y", percent) & linked)
    return stored(pairs.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")), "links")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Groups of documents connected by a similarity of at least ``percent`` hundredths.

    Sets hold the distinct runs of ``size`` words (a shorter text is one run).
    Returns ``id_col``, n_shingles, component_id (the smallest id that links
    reach, the row's own included) and kept (the row is its component's
    smallest id). Null texts and texts without words are linked with nothing;
    rows with a null id take part and never name a component unless all its
    ids are null. Repeated rows stay repeated. Other columns are ignored.
    """
    rows = stored(sketch_documents(docs, size, id_col, text_col), "sketches")
    full = rows.where("node is not null")
    nodes = stored(full.groupBy("node").agg(F.min("id").alias("first_id"), F.min(F.struct("id", "check")).alias("source"), *(F.min(c).alias(c) for c in (
        "n_shingles", *_BITS))), "nodes")

    in_band = full.select(F.explode("bands").alias("band"), "node")
    shared = in_band.groupBy("band").agg(F.min("node").alias("_first"), F.max("node").alias("_last")).where("_first != _last")
    members = stored(in_band.join(shared.select("band"), "band").distinct(), "bands")

    # ids may repeat or be null, so a text is known by its checksum too
    wanted = members.select("node").distinct().join(nodes, "node").select("node", "source.*")
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"), F.xxhash64(text_col).alias("_check"))
    texts = texts.join(wanted, F.col("_id").eqNullSafe(F.col("id")) & (F.col("_check") == F.col("check"))).select("node", "_text")
    sets = _full_sets(texts, size)
    sets = stored(sets, "shingles")

    reach = members.join(members.groupBy("band").count(), "band").groupBy("node").agg(F.sum("count").alias("reach"))
    hubs = members.join(reach, "node").groupBy("band").agg(F.max(F.struct("reach", "node"))["node"].alias("pivot"))
    stars = stored(members.join(hubs, "band").where("node != pivot").select("node", "pivot").distinct(), "stars")
    pairs = (stars.join(nodes.alias("x"), "node").join(nodes.alias("y"), (F.col("pivot") == F.col("y.node")) & _may_link("x", "y", percent))
             .select(F.col("x.node").alias("a"), F.col("pivot").alias("b")))
    links = _confirmed(pairs, sets, percent, "links")

    components = connected_components(links)
    clusters = connected_components(stars.select(F.col("node").alias("a"), F.col("pivot").alias("b")))
    more = _across_groups(_grouped(nodes, components), clusters, sets, percent)
    if not more.isEmpty():
        components = connected_components(links.union(more))

    component = _grouped(nodes.select("node", "first_id"), components)
    named = component.groupBy("g").agg(F.min("first_id").alias("component_id"))
    return (rows.join(component.join(named, "g").select("node", "component_id"), "node", "left")
            .withColumn("component_id", F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id")))
            .select(F.col("id").alias(id_col), "n_shingles", "component_id",
                    F.col("id").eqNullSafe(F.col("component_id")).alias("kept")))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the documents table, on runs of four words."""
    return near_duplicates(read_corpus(spark, root), size=4)
