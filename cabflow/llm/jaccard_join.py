"""Link documents whose shingle sets have a high Jaccard similarity, with parity sketches.

Every shingle flips one position of a wide bit sketch, so the Hamming distance of two sketches
is at most the size of their sets' symmetric difference. A similarity threshold bounds that
difference by d. The sketch is cut into more than d blocks; two linked documents differ in at
most d of them, so they agree in a block, and the rarest block they agree in is among the d + 1
rarest of either (pigeonhole). Documents meet on those blocks only, per band of set sizes, and
every pair found is verified on its exact sets.

Equal sets are merged before anything is joined, and documents that meet often are linked
through a few of them first: only members that are still unconnected are compared further. No
limit is set on any of these groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cabflow.operators.graph import components_of_links
from cabflow.llm.shingles import chunks, mix, shingle_hashes, word_hashes
from cabflow.llm.tables import read, real_id, stored, with_row_key

#: Upper ends of the size bands grow by this factor; blocks per band exceed d by BLOCK_RESERVE.
BAND_GROWTH = 1.5
#: Bits of the short sketch that rules out pairs by its Hamming distance before their texts are read.
SHORT_BITS = 1024
BLOCK_RESERVE = 1.15


def band_edges(percent: int) -> np.ndarray:
    """First set sizes of the bands. Sets of the first band only link with equal sets."""
    edges = [1, -(-percent // (100 - percent))]
    while edges[-1] < 2**40:
        edges.append(int(edges[-1] * BAND_GROWTH) + 1)
    return np.array(edges)


def most_different(size: int, percent: int) -> int:
    """Largest symmetric difference between a set of ``size`` and any set that it links with."""
    return size * (100 - percent) // percent


def block_keys(shingles: np.ndarray, band: int, edges: np.ndarray, percent: int) -> np.ndarray:
    """Keys of the sketch's blocks that are not all zero. A block's bits are held as the XOR of
    one random code per flipped position."""
    blocks = int(BLOCK_RESERVE * (most_different(int(edges[band + 1]) - 1, percent) + 1)) + 1
    codes = mix(shingles + np.uint64(band))
    place = codes % np.uint64(blocks)
    order = np.argsort(place, kind="stable")
    place = place[order]
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    bits = np.bitwise_xor.reduceat(mix(codes[order]), first)
    return mix(bits + mix(place[first] + np.uint64(band << 40)))


def sketch(shingles: np.ndarray, edges: np.ndarray, percent: int) -> tuple[list[np.ndarray], list[int]]:
    """For each band in which a set (sorted, distinct) can meet partners: its block keys, and how
    many of them, the most common ones, it need not offer there. Blocks that are all zero count
    as the most common; if a set needs them, a key that such sets share stands for them."""
    size = len(shingles)
    different = most_different(size, percent)
    if not different:
        return [], []
    band = int(np.searchsorted(edges, size, "right")) - 1
    keys, spare = [], []
    for b in (band, band + 1)[: 1 + (size * 100 >= percent * int(edges[band + 1]))]:
        own = block_keys(shingles, b, edges, percent)
        if len(own) <= different:
            own = np.append(own, mix(np.array([b], np.uint64)))
        keys.append(own)
        spare.append(max(0, len(own) - different - 1))
    return keys, spare


def nested(keys: list[list[np.ndarray]], spare: list[list[int]]) -> pa.Array:
    """The sketches of many sets as one Arrow column."""
    flat = [k for own in keys for k in own]
    values = np.concatenate([np.empty(0, np.uint64), *flat]).view(np.int64)
    lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, flat)]), pa.int32()), pa.array(values))
    blocks = pa.StructArray.from_arrays([lists, pa.array([n for own in spare for n in own], pa.int32())], ["keys", "spare"])
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, keys)]), pa.int32()), blocks)


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """Set size, digest and short sketch of every row; ``docs`` comes from ``with_row_key``. A
    set's digest names it from here on; 0 stands for no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in chunks(batches, "_text"):
            sets = distinct_shingles(texts, words)
            columns = [part.column("_id"), part.column("_hash"), pa.array([len(own) for own in sets], pa.int32()), digests(sets)]
            odd = [np.bincount((own % np.uint64(SHORT_BITS)).astype(int), minlength=SHORT_BITS) & 1 for own in sets]
            bits = np.packbits(np.array(odd, np.uint8), axis=1).view(np.int64)
            columns.append(pa.array(list(bits), pa.list_(pa.int64())))
            yield pa.RecordBatch.from_arrays(columns, ["_id", "_hash", "size", "node", "bits"])

    return docs.mapInArrow(run, "_id bigint, _hash bigint, size int, node bigint, bits array<bigint>")


def sketches(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Block keys of every row in each of its bands. They are not stored with the sets: hashing
    the texts again costs less than keeping and moving them would."""
    edges = band_edges(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in chunks(batches, "_text"):
            sets = distinct_shingles(texts, words)
            keys, spare = zip(*(sketch(own, edges, percent) for own in sets), strict=True)
            yield pa.RecordBatch.from_arrays([digests(sets), nested(keys, spare)], ["node", "bands"])

    return docs.select("_text").mapInArrow(run, "node bigint, bands array<struct<keys array<bigint>, spare int>>")


def distinct_shingles(texts: list[bytes], words: int) -> list[np.ndarray]:
    hashes, begins = word_hashes(texts)
    return [np.unique(shingle_hashes(hashes[a:b], words)) for a, b in zip(begins, begins[1:], strict=False)]


def digests(sets: list[np.ndarray]) -> pa.Array:
    return pa.array(np.array([np.bitwise_xor.reduce(mix(own)) for own in sets], np.uint64).view(np.int64))


def meetings(bands: DataFrame) -> DataFrame:
    """``key`` and ``node``: the sets that meet on each of their rarest shared blocks."""
    sets = bands.where(F.size("bands") > 0).groupBy("node").agg(F.first("bands").alias("bands"))
    band = sets.select("node", F.posexplode("bands").alias("band", "blocks"))
    keys = band.select("node", "band", F.col("blocks.spare").alias("spare"), F.explode("blocks.keys").alias("key"))
    shared = keys.withColumn("seen", F.count(F.lit(1)).over(W.partitionBy("key"))).where("seen > 1")
    # Blocks that nobody else has are the rarest, so the spare ones are the last of the shared.
    rank = F.row_number().over(W.partitionBy("node", "band").orderBy(F.desc("seen"), F.desc("key")))
    return shared.withColumn("rank", rank).where("rank > spare").select("key", "node")


def verified(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The rows of ``pairs`` (``src``, ``dst``) whose exact sets reach the similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: tuple[bytes, np.ndarray] = (b"", np.empty(0, np.uint64))
        for part, left in chunks(batches, "src_text"):
            right = [t.encode() for t in part.column("dst_text").to_pylist()]
            linked = []
            for a, b in zip(left, right, strict=True):
                if b != last[0]:
                    last = b, np.unique(shingle_hashes(word_hashes([b])[0], words))
                own = np.unique(shingle_hashes(word_hashes([a])[0], words))
                both = len(np.intersect1d(own, last[1], assume_unique=True))
                linked.append(100 * both >= percent * (len(own) + len(last[1]) - both))
            yield part.select(["src", "dst"]).filter(pa.array(linked, pa.bool_()))

    with_left = pairs.join(texts.select(F.col("node").alias("src"), F.col("_text").alias("src_text")), "src")
    both = with_left.join(texts.select(F.col("node").alias("dst"), F.col("_text").alias("dst_text")), "dst")
    return both.select("src", "dst", "src_text", "dst_text").mapInArrow(run, "src bigint, dst bigint")


def similar_size(percent: int, a: str, b: str):
    return F.expr(f"100L * least({a}, {b}) >= {percent} * greatest({a}, {b})")


def near_enough(percent: int, a: str, b: str):
    """Whether the short sketches allow the similarity: their Hamming distance is at most the
    symmetric difference, which the similarity bounds by a share of both sizes."""
    distance = " + ".join(f"bit_count({a}.bits[{i}] ^ {b}.bits[{i}])" for i in range(SHORT_BITS // 64))
    return F.expr(f"{100 + percent} * ({distance}) <= {100 - percent} * ({a}.size + {b}.size)")


def links_of(met: DataFrame, sets: DataFrame, texts: DataFrame, words: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Links that connect all sets that belong together, and their components."""
    # First each member with the first and the next one of its group: enough for most groups.
    order, own = W.partitionBy("key").orderBy("size", "node"), F.struct(F.col("node").alias("n"), F.col("size").alias("s"))
    near = met.select("node", "size", F.array(F.lag(own).over(order), F.first(own).over(order)).alias("others"))
    tried = near.select("node", "size", F.explode(F.array_compact("others")).alias("o"))
    tried = tried.where((F.col("o.n") != F.col("node")) & similar_size(percent, "size", "o.s"))
    pair = [F.greatest("node", "o.n").alias("src"), F.least("node", "o.n").alias("dst")]
    tried = stored(tried.select(*pair).distinct(), "first-pairs")
    links = stored(verified(tried, texts, words, percent), "first-links")
    joined = components_of_links(links)
    # Then all members of a group that are still in different components.
    known = stored(met.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node")), "met")
    open_groups = known.groupBy("key").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a <> b")
    open_rows = stored(known.join(open_groups.select("key"), "key").join(sets.select("node", "bits"), "node"), "open-groups")
    rest = (
        open_rows.alias("x")
        .join(open_rows.alias("y"), "key")
        .where((F.col("x.component") != F.col("y.component")) & (F.col("x.node") > F.col("y.node")) & similar_size(percent, "x.size", "y.size") & near_enough(percent, "x", "y"))
        .select(F.col("x.node").alias("src"), F.col("y.node").alias("dst"))
        .distinct()
        .join(tried, ["src", "dst"], "left_anti")
    )
    more = stored(verified(rest, texts, words, percent), "more-links")
    links = links.union(more)
    return links, components_of_links(links)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``_id``, ``_hash``, ``n_shingles`` (size of the set of ``words``-word shingles),
    ``component_id`` (smallest id reachable over links) and ``is_first`` (whether the row stands
    for its component) for every row of ``docs``.

    Two rows link if their sets share ``percent`` hundredths of their union or more. Words are
    separated by ASCII white space, A-Z count as lower case; a text of fewer words has one
    shingle. Rows without words link with nothing. Repeated rows link like other equal texts; a
    null id counts as the smallest id."""
    keyed = with_row_key(docs)
    rows = stored(shingle_sets(keyed, words), "shingle-sets")
    sets = rows.where("size > 0").groupBy("node").agg(F.min(F.struct("_id", "_hash")).alias("row"), F.first("size").alias("size"), F.first("bits").alias("bits"))
    found = stored(meetings(sketches(keyed, words, percent)), "meetings")
    shown = stored(sets.join(found.select("node").distinct(), "node").select("node", "size", "bits", "row.*"), "met-sets")
    met = found.join(shown.select("node", "size"), "node")
    texts = stored(keyed.join(shown.select("node", "_id", "_hash"), ["_id", "_hash"]).dropDuplicates(["node"]).select("node", "_text"), "met-texts")
    _, components = links_of(met, shown, texts, words, percent)
    joined = stored(
        rows.drop("bits").join(components, "node", "left")
        .select("_id", "_hash", "size", F.coalesce("component", "node").alias("component")),
        "components",
    )
    smallest = joined.where("size > 0").groupBy("component").agg(F.min(F.struct("_id", "_hash")).alias("smallest"))
    alone = F.col("size") == 0
    return joined.join(smallest, "component", "left").select(
        "_id",
        "_hash",
        F.col("size").cast("bigint").alias("n_shingles"),
        F.when(alone, F.col("_id")).otherwise(F.col("smallest._id")).alias("component_id"),
        (alone | (F.struct("_id", "_hash") == F.col("smallest"))).alias("is_first"),
    )


def similarity_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Components of all documents that share 85 hundredths of their four-word shingles."""
    found = near_duplicates(read(spark, folder, "documents"), words=4, percent=85)
    return found.select(real_id(F.col("_id")).alias("doc_id"), "n_shingles", real_id(F.col("component_id")).alias("component_id"))
