"""Find passages of a benchmark in training documents, also when they were edited.

Runs of four words (seeds) that a document shares with a benchmark item point to the passage
that may be a copy. Smith-Waterman alignment of the passage's words with the item's then gives the
share of the item that survives, with substitutions, gaps and insertions.

Documents and items meet in a join on their seeds. A rare seed is a key of its own. A seed that
many items hold, such as a common opening, counts only together with one of the item's rarest
words: a passage that keeps enough of an item's words can't lack all of the rarest ones, so
rarity saves comparisons and loses no copy. One pass over the documents, whatever the size of the
benchmark, ships only the passages around seeds; equal passages are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cabflow.llm.shingles import chunks, mix, shingle_hashes, word_hashes
from cabflow.llm.tables import id_or_lowest, read, real_id, stored

SEED_WORDS = 4
#: Share of an item's words that an alignment must keep, after penalties, to be a leak.
MIN_SCORE = 0.5
#: Items that may hold a seed before it takes a rare word to compare them.
RARE_SEED_ITEMS = 64
#: Slots of the seed table that goes to all executors: 64 per seed, at most 128 MB in all. Past
#: two million seeds it lets more passages through that share none; the join then drops them.
SLOTS_PER_SEED, MOST_SLOTS, BLOCK_SLOTS = 64, 2**27, 2**16
#: Cells of the alignment tables that are filled together.
ALIGNED_CELLS = 50_000

ITEMS = "item bigint, size int, words binary, seeds array<bigint>, distinct array<bigint>"
PASSAGES = "_id bigint, _hash bigint, first int, words binary, hits array<struct<seed: bigint, at: int>>"


def align(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Best local alignment scores of rows of word hashes, each padded with zeros: a match
    counts 1, a substitution or a skipped word -1."""
    columns = np.arange(passages.shape[1])
    above, best = np.zeros(passages.shape), np.zeros(len(passages))
    for words in items.T:
        match = np.where((words[:, None] == passages) & (passages != 0), 1, -1)
        diagonal = np.pad(above[:, :-1], ((0, 0), (1, 0))) + match
        row = np.maximum(np.maximum(diagonal, above - 1), 0)
        row = np.maximum.accumulate(row + columns, 1) - columns
        row[words == 0] = 0
        best, above = np.maximum(best, row.max(1)), row
    return best


def padded(rows: list[np.ndarray]) -> np.ndarray:
    out = np.zeros((len(rows), max(1, *map(len, rows), 1)), np.int64)
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def aligned_shares(pairs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The share of its item that each (item, passage) keeps. Pairs of like length go together."""
    out, block = np.zeros(len(pairs)), []
    order = sorted(range(len(pairs)), key=lambda i: len(pairs[i][1]))
    for n, i in enumerate(order, 1):
        block.append(i)
        if n == len(order) or (len(block) + 1) * len(pairs[order[n]][1]) > ALIGNED_CELLS:
            items, passages = zip(*(pairs[j] for j in block), strict=True)
            out[block] = align(padded(items), padded(passages)) / [len(item) for item in items]
            block = []
    return out


def room(size: int) -> int:
    """Words by which insertions and gaps may shift an item's later seeds."""
    return size // 4 + 2


def item_words(benchmark: DataFrame) -> DataFrame:
    """Words and seeds of every distinct item text of at least ``SEED_WORDS`` words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in chunks(batches):
            hashes, begins = word_hashes(texts)
            words = [hashes[a:b] for a, b in zip(begins, begins[1:], strict=False)]
            seeds = [shingle_hashes(w, SEED_WORDS).view(np.int64) for w in words]
            columns = [part.column("item"), pa.array([len(w) for w in words], pa.int32()), pa.array([w.tobytes() for w in words], pa.binary())]
            columns += [pa.array(seeds, pa.list_(pa.int64())), pa.array([np.unique(w).view(np.int64) for w in words], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["item", "size", "words", "seeds", "distinct"])

    texts = benchmark.where("text is not null").select(F.lower("text").alias("text")).distinct()
    return texts.select(F.xxhash64("text").alias("item"), "text").mapInArrow(run, ITEMS).where(F.col("size") >= SEED_WORDS)


def slots_of(seeds: np.ndarray, slots: int) -> list[np.ndarray]:
    """The three slots of each seed."""
    return [(mix(seeds + np.uint64(i)) % np.uint64(slots)).astype(np.int64) for i in range(3)]


def seed_table(seeds: DataFrame) -> np.ndarray:
    """A table of bytes. The least of a seed's three slots is 0 if no item holds it, and else at
    least the number of bits of the size of the longest item with it."""
    found = seeds.groupBy("seed").agg(F.max("size").alias("size"))
    wanted = max(BLOCK_SLOTS, SLOTS_PER_SEED * found.count())
    slots = min(MOST_SLOTS, 1 << (wanted - 1).bit_length())

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            bits = np.ceil(np.log2(rows["size"].to_numpy() + 1)).astype(np.int32)
            for slot in slots_of(rows["seed"].to_numpy().view(np.uint64), slots):
                yield pd.DataFrame({"slot": slot, "bits": bits})

    def packed(rows: pd.DataFrame) -> pd.DataFrame:
        block = np.zeros(BLOCK_SLOTS, np.uint8)
        block[rows["slot"] % BLOCK_SLOTS] = rows["bits"]
        return pd.DataFrame({"block": [rows["slot"].iloc[0] // BLOCK_SLOTS], "bytes": [block.tobytes()]})

    filled = found.mapInPandas(dealt, "slot bigint, bits int").groupBy("slot").agg(F.max("bits").alias("bits"))
    blocks = filled.groupBy(F.expr(f"slot div {BLOCK_SLOTS}")).applyInPandas(packed, "block bigint, bytes binary")
    table = np.zeros(slots, np.uint8)
    for row in blocks.toLocalIterator():
        table[row["block"] * BLOCK_SLOTS : (row["block"] + 1) * BLOCK_SLOTS] = np.frombuffer(row["bytes"], np.uint8)
    return table


def passages_of(docs: DataFrame, table: np.ndarray) -> DataFrame:
    """The stretches of ``docs`` around words that may be seeds, wide enough for the longest item
    with such a seed. ``first`` is a passage's first word, ``at`` counts from there."""
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def cut(words: np.ndarray) -> Iterator[tuple[int, bytes, list[dict]]]:
        seeds = shingle_hashes(words, SEED_WORDS)
        bits = np.minimum.reduce([shared.value[slot] for slot in slots_of(seeds, len(shared.value))])
        hits = np.flatnonzero(bits)
        # Items of up to 2^bits words: their hits are cut every four such lengths.
        reach = np.left_shift(1, np.maximum(bits[hits], 3).astype(np.int64))
        stretch = hits // (4 * reach)
        order = np.lexsort((hits, stretch, reach))
        hits, reach, stretch = hits[order], reach[order], stretch[order]
        ends = np.flatnonzero((np.diff(stretch) != 0) | (np.diff(reach) != 0)) + 1
        for at, width in zip(np.split(hits, ends), np.split(reach, ends), strict=True) if len(hits) else ():
            first = max(0, int(at[0] - 2 * width[0]))
            found = [{"seed": int(s), "at": int(a)} for s, a in zip(seeds[at].view(np.int64), at - first, strict=True)]
            yield first, words[first : at[-1] + 2 * width[0]].tobytes(), found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in chunks(batches):
            hashes, begins = word_hashes(texts)
            rows = [(i, *passage) for i, (a, b) in enumerate(zip(begins, begins[1:], strict=False)) if b - a >= SEED_WORDS for passage in cut(hashes[a:b])]
            if rows:
                row, first, words, hits = zip(*rows, strict=True)
                columns = [part.column(c).take(pa.array(row)) for c in ("_id", "_hash")]
                columns += [pa.array(first, pa.int32()), pa.array(words, pa.binary()), pa.array(hits, pa.list_(pa.struct([("seed", pa.int64()), ("at", pa.int32())])))]
                yield pa.RecordBatch.from_arrays(columns, ["_id", "_hash", "first", "words", "hits"])

    rows = docs.select(id_or_lowest(F.col("doc_id")).alias("_id"), F.xxhash64("text").alias("_hash"), F.lower("text").alias("text"))
    return rows.mapInArrow(run, PASSAGES)


def rarest_words(items: DataFrame, min_score: float) -> DataFrame:
    """``item`` and ``word``: of each item, so many of its rarest words that no passage without
    any of them keeps ``min_score`` of the item."""
    words = items.select("item", "size", F.explode("distinct").alias("word"))
    seen = words.groupBy("word").agg(F.count(F.lit(1)).alias("seen"))
    rank = F.row_number().over(W.partitionBy("item").orderBy("seen", "word"))
    enough = F.col("size") - F.floor(F.col("size") * min_score) + 1
    return words.join(seen, "word").withColumn("rank", rank).where(F.col("rank") <= enough).select("item", "word")


def candidates(passages: DataFrame, items: DataFrame, seeds: DataFrame, min_score: float) -> DataFrame:
    """``passage``, ``item`` and ``begins``: where in the passage the item would begin."""
    hits = passages.select("passage", F.explode("hits").alias("hit")).select("passage", "hit.*")
    held = seeds.groupBy("seed").agg(F.count_distinct("item").alias("items"))
    common = stored(held.where(F.col("items") > RARE_SEED_ITEMS).select("seed"), "common-seeds")
    found = hits.join(seeds.join(common, "seed", "left_anti"), "seed").select("passage", "item", F.expr("at - place").alias("begin"))
    if not common.isEmpty():
        shared = seeds.join(common, "seed")
        keyed = shared.join(rarest_words(items.join(shared.select("item").distinct(), "item", "left_semi"), min_score), "item")
        with_common = hits.join(common, "seed")
        words = passages.join(with_common.select("passage").distinct(), "passage", "left_semi").select("passage", F.explode(words_in("words")).alias("word"))
        both = with_common.join(words, "passage").join(keyed, ["seed", "word"])
        found = found.union(both.select("passage", "item", F.expr("at - place")))
    return found.groupBy("passage", "item").agg(F.collect_set("begin").alias("begins"))


def words_in(column: str):
    """The distinct word hashes of a binary column of them."""

    @F.pandas_udf("array<bigint>")
    def run(words: pd.Series) -> pd.Series:
        return words.map(lambda own: np.unique(np.frombuffer(own, np.int64)))

    return run(column)


def scored(pairs: DataFrame, min_score: float) -> DataFrame:
    """The places of the passages that keep ``min_score`` of an item."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            places, pieces = [], []
            for passage, item, begins, words, text in rows.itertuples(index=False):
                words, text, last = np.frombuffer(words, np.int64), np.frombuffer(text, np.int64), None
                slack = room(len(words))
                for begin in sorted(begins):
                    # Inserted and skipped words shift the place of later seeds by a little.
                    if last is None or begin > last + slack:
                        last = begin
                        piece = text[max(0, begin - slack) : begin + len(words) + 2 * slack]
                        # No alignment matches more words than the two have in common.
                        if np.isin(words, piece).mean() >= min_score:
                            places.append((passage, item, max(0, begin)))
                            pieces.append((words, piece))
            out = pd.DataFrame(places, columns=["passage", "item", "begin"])
            out["score"] = aligned_shares(pieces)
            yield out[out["score"] >= min_score]

    return pairs.select("passage", "item", "begins", "words", "text").mapInPandas(run, "passage bigint, item bigint, begin int, score double")


def leaks(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``doc_id``, ``text_hash``, ``item_id``, ``score`` (0 to 1) and ``start`` (word position) of
    the best copy of each benchmark item in each of ``docs``, if it keeps at least ``min_score`` of
    the item's words. The hash tells apart texts whose ids are missing or repeat.

    Words are separated by ASCII white space and compared in lower case. Null texts match
    nothing, nor do items of fewer than four words. Rows with the same id and text are reported
    once, items with the same text under each of their ids. Very long texts are cut into passages
    that overlap by more than an item. Empty tables give an empty result."""
    items = stored(item_words(benchmark), "items")
    seeds = items.select("item", "size", F.posexplode("seeds").alias("place", "seed"))
    rows = stored(passages_of(docs, seed_table(seeds)).withColumn("passage", F.xxhash64("words", "hits")), "passages")
    passages = rows.select("passage", "words", "hits").dropDuplicates(["passage"])
    found = candidates(passages, items, seeds.drop("size"), min_score)
    pairs = found.join(items.select("item", "words"), "item").join(passages.select("passage", F.col("words").alias("text")), "passage")
    ids = benchmark.select(F.xxhash64(F.lower("text")).alias("item"), F.col("item_id").cast("bigint")).distinct()
    copies = rows.select("_id", "_hash", "first", "passage").join(scored(pairs, min_score), "passage").join(ids, "item")
    best = F.max(F.struct("score", (-F.col("first") - F.col("begin")).alias("before")))
    return copies.groupBy("_id", "_hash", "item_id").agg(best.alias("best")).select(
        real_id(F.col("_id")).alias("doc_id"), F.col("_hash").alias("text_hash"), "item_id", "best.score", (-F.col("best.before")).alias("start")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that copies a benchmark item, exactly or edited, with the items."""
    return leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark")).drop("text_hash")
