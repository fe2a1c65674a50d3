"""Byte-level BPE encoding and decoding of whole texts with a given public vocabulary.

``Bpe`` reads a byte-level BPE tokenizer file. A piece of text becomes a doubly linked list of
symbols; a priority queue holds the rank and place of every mergeable pair, and entries whose
symbols have changed meanwhile are skipped when they come up. Decoding joins the vocabulary's
byte strings. Spark deals the documents out; every worker holds one table and a bounded cache
of pieces, so memory does not grow with the corpus.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import accumulate, chain

import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.tables import read

TOKENIZER_FILE = "byte_bpe_50k.json"
#: The split rule of byte-level BPE.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same rule for Python's own, faster engine. Both agree on texts without these characters:
#: separators U+001C to U+001F, superscripts and fractions, and scripts from Armenian on.
PLAIN_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"""
NOT_PLAIN = r"[\x1c-\x1f\xb2\xb3\xb9\xbc-\xbe\u0558-\U0010ffff]"
#: Pieces whose ids a worker remembers. When so many are new, those not seen since the last
#: time are forgotten.
CACHED_PIECES = 250_000


def byte_characters() -> list[str]:
    """The character that stands for each byte in the vocabulary: printable Latin-1 bytes stand
    for themselves, the others are numbered from 256 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class Bpe:
    def __init__(self, definition: str):
        model = json.loads(definition)
        characters = byte_characters()
        as_byte = {c: b for b, c in enumerate(characters)}
        vocabulary = model["model"]["vocab"]
        self.added = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.strings: list[bytes] = [b""] * (1 + max([*vocabulary.values(), *self.added.values()]))
        for token, i in vocabulary.items():
            if token not in self.added:
                self.strings[i] = bytes(as_byte[c] for c in token)
        for token, i in self.added.items():
            self.strings[i] = token.encode()
        self.of_byte = [vocabulary[c] for c in characters]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"]]
        self.merges = [(vocabulary[a] << 32 | vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self.ranks = {pair: rank for rank, (pair, _) in reversed(list(enumerate(self.merges)))}
        self._start()

    def _start(self) -> None:
        self.split = regex.compile(SPLIT)
        self.split_plain, self.not_plain = re.compile(PLAIN_SPLIT), re.compile(NOT_PLAIN)
        self.split_added = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")")
        self.cache: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}

    def __getstate__(self):
        return {k: self.__dict__[k] for k in ("added", "strings", "of_byte", "merges", "ranks")}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self._start()

    def merge(self, piece: bytes) -> tuple[int, ...]:
        """Ids of one piece: the pair of lowest rank merges first, the leftmost of equals."""
        ids = [self.of_byte[b] for b in piece]
        end, ranks, merges = len(ids), self.ranks, self.merges
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        queue = [r << 32 | i for i in range(end - 1) if (r := ranks.get(ids[i] << 32 | ids[i + 1])) is not None]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            at = entry & 0xFFFFFFFF
            pair, merged = merges[entry >> 32]
            right = after[at]
            if right == end or ids[at] < 0 or ids[at] << 32 | ids[right] != pair:
                continue
            ids[at], ids[right] = merged, -1
            after[at] = beyond = after[right]
            if beyond != end:
                before[beyond] = at
                if (r := ranks.get(merged << 32 | ids[beyond])) is not None:
                    heappush(queue, r << 32 | at)
            left = before[at]
            if left >= 0 and (r := ranks.get(ids[left] << 32 | merged)) is not None:
                heappush(queue, r << 32 | left)
        return tuple(i for i in ids if i >= 0)

    def pieces(self, text: str) -> list[str]:
        if not self.not_plain.search(text):
            return self.split_plain.findall(text)
        if any(unicodedata.category(c) == "Cn" for c in set(text)):
            # Characters newer than Python's tables: libraries disagree on which are letters.
            from tokenizers.pre_tokenizers import ByteLevel

            rule = ByteLevel(add_prefix_space=False)
            return [text[a:b] for _, (a, b) in rule.pre_tokenize_str(text)]
        return self.split.findall(text)

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text. Added tokens in the text get their own ids."""
        if any(token in text for token in self.added):
            parts = self.split_added.split(text)
            return [i for p in parts if p for i in ([self.added[p]] if p in self.added else self.encode(p))]
        if len(self.cache) > CACHED_PIECES:
            self.cache, self.older = {}, self.cache
        cache, out = self.cache, []
        for piece in self.pieces(text):
            ids = cache.get(piece)
            if ids is None:
                ids = self.older.get(piece) or self.merge(piece.encode())
                if len(piece) < 64:
                    cache[piece] = ids
            out.append(ids)
        return list(chain.from_iterable(out))

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.strings.__getitem__, ids)).decode(errors="replace")


def load(spark: SparkSession, path: str) -> Broadcast:
    """A tokenizer file of the local file system, sent once to each executor (a few MB)."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(Bpe(file.read()))


def _replaced(batch: pa.RecordBatch, column: str, name: str, values: pa.Array) -> pa.RecordBatch:
    kept = [c for c in batch.schema.names if c != column]
    return pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), values], [*kept, name])


def encode(docs: DataFrame, bpe: Broadcast) -> DataFrame:
    """``doc_id`` and the ``token_ids`` of the whole text of every row; null text has none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                ids = [bpe.value.encode(t.as_py() or "") for t in part.column("text")]
                offsets = pa.array([0, *accumulate(map(len, ids))], pa.int32())
                values = pa.array(chain.from_iterable(ids), pa.int32())
                yield _replaced(part, "text", "token_ids", pa.ListArray.from_arrays(offsets, values))

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, token_ids array<int>")


def decode(tokens: DataFrame, bpe: Broadcast) -> DataFrame:
    """``tokens`` with a column ``decoded``, the text that ``token_ids`` stand for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                texts = [bpe.value.decode(ids.values.to_numpy().tolist()) for ids in part.column("token_ids")]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "decoded"])

    return tokens.mapInArrow(run, "doc_id bigint, token_ids array<int>, decoded string")


def with_digests(decoded: DataFrame) -> DataFrame:
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def round_trip(docs: DataFrame, path: str) -> DataFrame:
    """Every row of ``docs`` as token ids, with digests of the ids and of the decoded text.
    Null and empty texts have no tokens and decode to an empty text."""
    bpe = load(docs.sparkSession, path)
    return with_digests(decode(encode(docs, bpe), bpe))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of all documents under the vocabulary in TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return round_trip(read(spark, folder, "documents"), path).drop("token_ids")
