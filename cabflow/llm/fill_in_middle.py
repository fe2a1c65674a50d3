"""Rearrange texts so that a model learns to fill in a missing middle.

A text is cut at two token borders into prefix, middle and suffix, and the middle goes to the
end behind markers. Where the cuts fall depends on the number of tokens. To count them, a
rolling hash over the last 32 bytes splits each text into chunks whose borders depend on
content alone, so a passage that many documents share gives the same chunks in each. A chunk's
count is remembered under its content, with whether it begins and ends in a word; counts of
neighbours are added, less the word that runs over the border. Only the two chunks that hold a
cut are looked at again.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.shingles import chunks
from cabflow.llm.tables import read

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: Bytes per chunk: about ``1 << CHUNK_BITS`` more than the least. Longer ones, as in texts that
#: repeat one character, are counted but not remembered.
CHUNK_BITS, LEAST_CHUNK, LONGEST_REMEMBERED = 9, 64, 4096
REMEMBERED = 20_000

WORD = re.compile(rb"[A-Za-z]+")
#: A token starts at a word or at the first byte of any other character.
TOKEN_START = re.compile(rb"[A-Za-z]+|[^A-Za-z\x80-\xbf]")
LETTERS = bytes(b for b in range(128) if chr(b).isalpha())
CONTINUED = bytes(range(0x80, 0xC0))
GEAR = np.random.default_rng(20240301).integers(0, 2**32, 256, np.uint32)

DIVIDED = "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"


def split(text: bytes) -> list[bytes]:
    """``text`` in chunks that end where the rolling hash of 32 bytes begins with zeros."""
    rolling = GEAR[np.frombuffer(text, np.uint8)]
    for step in (1, 2, 4, 8, 16):
        rolling[step:] = rolling[step:] + (rolling[:-step] << np.uint32(step))
    out, start = [], 0
    for end in (np.flatnonzero(rolling >> np.uint32(32 - CHUNK_BITS) == 0) + 1).tolist():
        if end - start >= LEAST_CHUNK:
            out.append(text[start:end])
            start = end
    if start < len(text):
        out.append(text[start:])
    return out


def count(chunk: bytes) -> tuple[int, bool, bool]:
    """Tokens of a chunk on its own, and whether its first and its last byte are letters."""
    others = len(chunk.translate(None, LETTERS + CONTINUED))
    return len(WORD.findall(chunk)) + others, chunk[0] in LETTERS, chunk[-1] in LETTERS


remembered_count = lru_cache(REMEMBERED)(count)


class Tokens:
    """The token borders of one text."""

    def __init__(self, text: bytes):
        self.text, self.parts = text, split(text)
        found = [(remembered_count if len(p) <= LONGEST_REMEMBERED else count)(p) for p in self.parts]
        ends = [False, *(last for _, _, last in found)]
        self.joined = [first and before for (_, first, _), before in zip(found, ends)]
        self.totals = list(accumulate(n - joined for (n, _, _), joined in zip(found, self.joined)))
        self.offsets = [0, *accumulate(map(len, self.parts))]

    def __len__(self) -> int:
        return self.totals[-1] if self.totals else 0

    def border(self, k: int) -> int:
        """The byte at which token ``k`` starts, counted from 0; the text's end if it has only ``k``."""
        if k >= len(self):
            return len(self.text)
        at = bisect_right(self.totals, k)
        skipped = k - (self.totals[at - 1] if at else 0) + self.joined[at]
        return self.offsets[at] + next(islice(TOKEN_START.finditer(self.parts[at]), skipped, None)).start()


def characters(text: bytes) -> int:
    return len(text.translate(None, CONTINUED))


def draws(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers below 2^32 that depend on the id and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint").alias(f"draw_{i}") for i in range(4)]


def rearrange(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """One row for every row of ``docs``: ``n`` tokens (a run of A-Z letters or any other single
    character), the ``form`` and the ``output``.

    ``psm`` puts the parts as prefix, suffix, middle, ``spm`` as suffix, prefix, middle; of the
    texts not left ``plain``, ``suffix_first_percent`` are ``spm``. Empty and null texts and
    those that hold one of the markers stay plain, and their parts have no lengths. Null ids
    share their draws, repeated rows give repeated results, an empty table gives none, and
    other columns are left aside. A text of any length is one value; no row needs another."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in chunks(batches):
            numbers = zip(*(part.column(f"draw_{i}").to_pylist() for i in range(4)))
            rows = [divide(text, *drawn) for text, drawn in zip(texts, numbers)]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()))]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    def divide(text: bytes, first: int, second: int, plain: int, order: int) -> tuple:
        tokens = Tokens(text)
        n = len(tokens)
        if not text or plain % 100 >= 100 - plain_percent or any(m.encode() in text for m in (PREFIX, SUFFIX, MIDDLE)):
            return n, "plain", None, None, text.decode()
        low, high = sorted((first % (n + 1), second % (n + 1)))
        a, b = tokens.border(low), tokens.border(high)
        parts = {PREFIX: text[:a], SUFFIX: text[b:], MIDDLE: text[a:b]}
        form, places = ("spm", (SUFFIX, PREFIX, MIDDLE)) if order % 100 < suffix_first_percent else ("psm", (PREFIX, SUFFIX, MIDDLE))
        output = b"".join(p.encode() + parts[p] for p in places)
        return n, form, characters(parts[PREFIX]), characters(parts[MIDDLE]), output.decode()

    return docs.select(F.col("doc_id").cast("bigint"), "text", *draws(F.col("doc_id"), seed)).mapInArrow(run, DIVIDED)


def restore(form: Column, output: Column) -> Column:
    """The text that ``output`` was made from. Each marker is met first where it was put."""

    def after(text: Column, marker: str) -> Column:
        return F.substring(text, F.locate(marker, text) + len(marker), F.char_length(text))

    def between(first: str, second: str) -> Column:
        return F.substring_index(after(output, first), second, 1)

    middle = after(output, MIDDLE)
    psm = F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE))
    spm = F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def rearranged_digests(spark: SparkSession, folder: str) -> DataFrame:
    """All documents rearranged, with digests of the outputs and of the texts restored from them."""
    return rearrange(read(spark, folder, "documents")).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore(F.col("form"), F.col("output")), 256).alias("restored_sha256"),
    )
