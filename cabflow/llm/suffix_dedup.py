"""Remove byte strings of a fixed length that occur more than once in a corpus.

Any string of ``length`` bytes holds a smallest 64-byte gram (by hash), the same wherever the
string stands. Consecutive strings with the same smallest gram form a fragment; equal strings are
always in fragments of the same gram. Fragments whose gram occurs once hold no repeat, and where
all fragments of a gram are equal, every string repeats. The others are merged where equal and
dealt to tasks by gram, and each task builds one suffix array over its fragments: strings that
repeat stand next to each other there. A gram with more fragments than one task should hold, as
in a passage that a third of all texts share, is split again by the smallest gram under another
hash, which equal strings have in common too. The array runs over words instead
of bytes, which orders the suffixes at word starts exactly as a byte-wise one; strings that begin
inside a word are told apart by the rest of that word and the place of the suffix behind it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cabflow.llm.shingles import BASE, BYTE_VALUES, chunks, mix
from cabflow.llm.suffix_array import suffix_array
from cabflow.llm.tables import read, real_id, stored, with_row_key

LENGTH = 200
GRAM = 64
#: Bytes of fragments per suffix array.
TASK_BYTES = 3_000_000

#: How often a gram with too many fragments is split before a task takes it as it is.
MOST_SPLITS = 8

#: Words end with white space or with the first byte of a character of three bytes or more.
BREAKS = (np.arange(256) <= 32) | (np.arange(256) >= 0xE0)


def fragments(texts: list[bytes], length: int, seed: int = 0) -> tuple[np.ndarray, ...]:
    """Text number, start, number of strings, gram hash and digest of all fragments, and whether
    the gram stands more than once in ``texts``. Each ``seed`` orders the grams anew."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    begins = np.cumsum(sizes) - sizes
    count = len(data) - length + 1
    if count <= 0 or sizes.max() < length:
        return tuple(np.empty(0, t) for t in (int, int, int, np.uint64, np.uint64, bool))
    # Hashes of the strings of 1, 2, 4 ... bytes at every place; those that make up the length stay.
    hashes, factors = {}, {}
    values, step, factor = BYTE_VALUES[data], 1, int(BASE)
    while step <= length:
        if step & length or step == GRAM:
            hashes[step], factors[step] = values, factor
        values = values[:-step] + np.uint64(factor) * values[step:]
        step, factor = 2 * step, factor * factor % 2**64
    whole, done, shift = np.zeros(count, np.uint64), 0, 1
    for part in sorted(hashes, reverse=True):
        if part & length:
            whole += hashes[part][done : done + count] * np.uint64(shift)
            done, shift = done + part, shift * factors[part] % 2**64
    grams = low = mix(hashes[GRAM] + np.uint64(seed) * BASE)
    reach, span = 1, length - GRAM + 1
    while 2 * reach <= span:
        low, reach = np.minimum(low[:-reach], low[reach:]), 2 * reach
    low = np.minimum(low[:count], low[span - reach : span - reach + count])

    long = sizes >= length
    edge = np.zeros(len(data) + 1, int)
    edge[begins[long]] += 1
    edge[begins[long] + sizes[long] - length + 1] -= 1
    inside = np.cumsum(edge)[: count + 1] > 0
    inside[count] = False
    changed = np.concatenate([[True], low[1:] != low[:-1], [True]])
    changed[begins[long]] = True
    left = np.concatenate([[False], inside[:-1] & ~inside[1:]])
    marks = np.flatnonzero((inside & changed) | left)
    starts = marks[inside[marks]]
    counts = np.diff(np.append(marks, count))[inside[marks]]
    whole[~inside[:count]] = 0
    digest = mix(np.add.reduceat(mix(whole) * inside[:count], starts) + whole[starts] * BASE + counts.astype(np.uint64))
    owner = np.searchsorted(begins, starts, "right") - 1
    # Empty texts begin where the next text does.
    # Short periods repeat a gram inside one fragment. A table of hash ends picks the places to count.
    listed, ends = np.zeros(1 << 20, bool), np.uint64((1 << 20) - 1)
    listed[low[starts] & ends] = True
    values, times = np.unique(grams[listed[grams & ends]], return_counts=True)
    return owner, starts - begins[owner], counts, low[starts], digest, np.isin(low[starts], values[times > 1])


def fragment_rows(texts: DataFrame, length: int, seed: int) -> DataFrame:
    """The fragments of every row of ``texts`` (``_id``, ``_hash``, ``_text``, ``copies``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, values in chunks(batches, "_text"):
            owner, start, count, gram, digest, twice = fragments(values, length, seed)
            ids = [part.column(c).take(pa.array(owner)) for c in ("_id", "_hash", "copies")]
            numbers = [pa.array(x, pa.int32()) for x in (start, count)] + [pa.array(x.view(np.int64)) for x in (gram, digest)]
            yield pa.RecordBatch.from_arrays([*ids, *numbers, pa.array(twice)], ["_id", "_hash", "copies", "start", "count", "gram", "digest", "twice"])

    return texts.mapInArrow(run, "_id bigint, _hash bigint, copies bigint, start int, count int, gram bigint, digest bigint, twice boolean")


def words_of(data: np.ndarray, ends: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Start of every word, and the end of what tells it from others. ``ends`` are the ends of
    the fragments, where words end as well. A run of more than ``longest`` bytes without a break
    is not one word: each of its bytes begins one, as far as ``longest`` before the break."""
    breaks = BREAKS[data]
    breaks[ends - 1] = True
    stops = np.flatnonzero(breaks) + 1
    starts = np.concatenate([[0], stops[:-1]])
    long = np.flatnonzero(stops - starts > longest)
    extra = [np.arange(starts[i] + 1, stops[i] - longest + 1) for i in long]
    starts = np.sort(np.concatenate([starts, *extra]))
    stop = stops[np.searchsorted(stops, starts, "right")]
    return starts, np.minimum(stop, starts + longest)


def common_bytes(data: np.ndarray, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """Number of equal bytes from places ``a`` and ``b`` on, up to ``limit`` for each pair."""
    packed = np.zeros(len(data), np.uint64)
    for i in range(min(8, len(data))):
        packed[: len(data) - i] |= data[i:].astype(np.uint64) << np.uint64(8 * i)
    same, active = np.zeros(len(a), int), np.flatnonzero(limit > 0)
    while len(active):
        at = same[active]
        x = packed[np.minimum(a[active] + at, len(data) - 1)] ^ packed[np.minimum(b[active] + at, len(data) - 1)]
        low = x & (~x + np.uint64(1))
        same[active] += np.where(x == 0, 8, np.log2(np.maximum(low, 1).astype(float)).astype(int) // 8)
        active = active[(x == 0) & (same[active] < limit[active])]
    return np.minimum(same, limit)


def repeated(texts: list[bytes], strings: np.ndarray, copies: np.ndarray, length: int) -> list[np.ndarray]:
    """Which of the first ``strings`` strings of ``length`` bytes of each text occur more than
    once, where each text counts ``copies`` times."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    starts, stops = words_of(data, ends, length // 2)
    joined = data.tobytes()
    contents = [joined[a:b] for a, b in zip(starts.tolist(), stops.tolist(), strict=True)]
    ranks = {content: i for i, content in enumerate(sorted(set(contents)), 1)}
    symbols = np.fromiter(map(ranks.__getitem__, contents), np.int64, len(contents))
    owner = np.searchsorted(ends, starts, "right")
    # A zero after each text ends its suffixes.
    place = np.arange(len(symbols)) + owner
    text = np.zeros(len(symbols) + len(texts), np.int64)
    text[place] = symbols
    word = np.full(len(text), -1)
    word[place] = np.arange(len(symbols))
    order = word[suffix_array(text)]
    order = order[order >= 0]
    rank = np.empty(len(order), int)
    rank[order] = np.arange(len(order))
    room = ends[owner] - starts
    shared = common_bytes(data, starts[order[:-1]], starts[order[1:]], np.minimum(np.minimum(room[order[:-1]], room[order[1:]]), length))

    found = np.zeros(len(data), bool)
    limit = ends - np.array([len(t) for t in texts]) + strings
    following = np.append(starts[1:], len(data))
    sizes = following - starts
    # Words in order of size; ``rest`` names the last bytes of each, one byte more every time.
    rest = np.zeros(len(starts), np.int64)
    active = np.arange(len(starts) - 1)
    for size in range(1, int(sizes.max()) + 1):
        active = active[sizes[active] >= size]
        at = following[active] - size
        _, rest_ids = np.unique(rest[active] * 256 + data[at], return_inverse=True)
        rest[active] = rest_ids
        valid = at < limit[owner[active]]
        group = np.concatenate([[0], np.cumsum(shared < length - size)])
        behind = group[rank[active[valid] + 1]]
        _, key = np.unique(rest_ids[valid] * (len(group) + 1) + behind, return_inverse=True)
        if len(key):
            times = np.bincount(key, copies[owner[active[valid]]])
            found[at[valid]] = times[key] > 1
    return [found[e - len(t) : e - len(t) + n] for t, e, n in zip(texts, ends, strings, strict=True)]


def ranges(flags: np.ndarray) -> np.ndarray:
    """Starts and ends of the runs of true values, in turn."""
    return np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))


def repeated_ranges(parts: DataFrame, length: int) -> DataFrame:
    """For each distinct fragment with repeated strings: the ranges of their starts in it.
    ``parts`` holds ``task``, ``gram``, ``digest``, ``count``, ``copies`` and ``bytes``."""

    def run(table: pa.Table) -> pa.Table:
        texts = table.column("bytes").to_pylist()
        counts, copies = (table.column(c).to_numpy() for c in ("count", "copies"))
        found = [ranges(f) for f in repeated(texts, counts, copies, length)]
        out = pa.table([table.column("gram"), table.column("digest"), pa.array(found, pa.list_(pa.int64()))], ["gram", "digest", "found"])
        return out.filter(pa.array([len(f) > 0 for f in found], pa.bool_()))

    return parts.groupBy("task").applyInArrow(run, "gram bigint, digest bigint, found array<bigint>")


def repeats_of(texts: DataFrame, length: int, task_bytes: int, seed: int = 0) -> DataFrame:
    """``_id``, ``_hash`` and ``found``, the ranges of starts of strings that occur more than once,
    for each of ``texts`` that has any. A text with ``copies`` counts as often."""
    own = stored(fragment_rows(texts, length, seed), "fragments")
    shared = own.groupBy("gram").agg(F.sum("copies").alias("places"), F.max("twice").alias("gram_twice")).where("places > 1 or gram_twice")
    open_rows = stored(own.join(shared.select("gram", "gram_twice"), "gram"), "open-fragments")
    distinct = stored(
        open_rows.groupBy("gram", "digest", "gram_twice").agg(
            F.sum("copies").alias("copies"), F.min(F.struct("_id", "_hash", "start", "count")).alias("first")
        ).select("gram", "digest", "gram_twice", "copies", "first.*"),
        "distinct-fragments",
    )
    sizes = distinct.groupBy("gram").agg(F.count(F.lit(1)).alias("kinds"), F.sum(F.col("count") + length).alias("gram_bytes"))
    sized = distinct.join(sizes, "gram")
    alone = (F.col("kinds") == 1) & ~F.col("gram_twice")
    settled = sized.where(alone).select("gram", "digest", F.array(F.lit(0), F.col("count")).cast("array<bigint>").alias("found"))
    too_large = F.col("gram_bytes") > task_bytes
    total, large = sizes.agg(F.sum("gram_bytes"), F.count_if(too_large)).first()
    cut = F.expr(f"substring(cast(_text as binary), start + 1, count + {length - 1})").alias("bytes")
    unlike = sized.where(~alone).select("gram", "digest", "count", "copies", "_id", "_hash", "start", too_large.alias("large"))
    parts = unlike.join(texts.select("_id", "_hash", "_text"), ["_id", "_hash"]).select("gram", "digest", "count", "copies", "large", cut)
    if large and seed < MOST_SPLITS:
        parts = stored(parts, "fragment-bytes")
        again = parts.where("large").select(F.col("gram").alias("_id"), F.col("digest").alias("_hash"), F.col("bytes").alias("_text"), "copies")
        split = repeats_of(again, length, task_bytes, seed + 1)
        settled = settled.unionByName(split.select(F.col("_id").alias("gram"), F.col("_hash").alias("digest"), "found"))
        parts = parts.where("not large")
    tasks = math.ceil((total or 0) / task_bytes) or 1
    dealt = parts.drop("large").withColumn("task", F.pmod(F.xxhash64("gram"), F.lit(tasks)))
    found = stored(repeated_ranges(dealt, length).unionByName(settled), "repeated-ranges")
    return (
        open_rows.join(found, ["gram", "digest"])
        .select("_id", "_hash", F.transform("found", lambda x: x + F.col("start")).alias("found"))
        .groupBy("_id", "_hash")
        .agg(F.flatten(F.collect_set("found")).alias("found"))
    )


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH, task_bytes: int = TASK_BYTES) -> DataFrame:
    """Per row of ``docs``: ``_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and
    ``kept``, the remaining bytes.

    A byte goes if a string of ``length`` bytes covers it that also starts anywhere else, in the
    same text or another, judged on the texts as they came. Repeated rows are copies like any
    others, also without an id. Null texts are empty; shorter texts stay whole. A text of any
    length is searched whole, and an empty table gives an empty result."""
    rows = with_row_key(docs)
    per_row = repeats_of(rows.withColumn("copies", F.lit(1).cast("bigint")), length, task_bytes)

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in chunks(batches, "_text"):
            out = []
            for text, found in zip(texts, part.column("found").to_pylist(), strict=True):
                edge = np.zeros(len(text) + 1, np.int64)
                if found:
                    np.add.at(edge, found[::2], 1)
                    np.add.at(edge, np.array(found[1::2]) + length - 1, -1)
                gone = np.cumsum(edge)[:-1] > 0
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes() if found else text
                out.append((len(text), len(text) - len(kept), len(ranges(gone)) // 2, kept))
            columns = [pa.array(list(c), t) for c, t in zip(zip(*out, strict=True), [pa.int64()] * 3 + [pa.binary()], strict=True)]
            yield pa.RecordBatch.from_arrays([part.column("_id"), *columns], ["_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = rows.join(per_row, ["_id", "_hash"], "left").select("_id", "_text", "found")
    return joined.mapInArrow(cut_out, "_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def repeated_string_report(spark: SparkSession, folder: str) -> DataFrame:
    """What removing all repeated strings of 200 bytes leaves of each document."""
    out = remove_repeated_strings(read(spark, folder, "documents"))
    return out.select(real_id(F.col("_id")).alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
