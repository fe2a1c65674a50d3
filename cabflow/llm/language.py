"""Language identification with spans for mixed-language texts.

Each word's script narrows the languages it can belong to; character trigrams score the word
under those. A Viterbi pass finds the best sequence of languages, where every change costs a
penalty, so single ambiguous words do not break a span. Documents of a batch go through the
pass side by side as numpy arrays.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cabflow.llm.labelled import SHARES, held_out, share_limit
from cabflow.llm.shingles import chunks
from cabflow.llm.tables import read

#: Documents that the trigrams of each language are counted in, and trigrams kept of each, at most.
SAMPLE_DOCUMENTS = 2_000
TRIGRAMS = 50_000
SWITCH_PENALTY = 12.0
CACHED_WORDS = 300_000
UNKNOWN = "und"

#: First code points of script blocks, in order.
SCRIPTS = {
    0x0000: "Latin", 0x0370: "Greek", 0x0400: "Cyrillic", 0x0530: "Armenian", 0x0590: "Hebrew", 0x0600: "Arabic",
    0x0900: "Devanagari", 0x0980: "Bengali", 0x0A00: "Gurmukhi", 0x0A80: "Gujarati", 0x0B00: "Oriya", 0x0B80: "Tamil",
    0x0C00: "Telugu", 0x0C80: "Kannada", 0x0D00: "Malayalam", 0x0D80: "Sinhala", 0x0E00: "Thai", 0x0E80: "Lao",
    0x0F00: "Tibetan", 0x1000: "Myanmar", 0x10A0: "Georgian", 0x1100: "Hangul", 0x1200: "Ethiopic", 0x1E00: "Latin",
    0x1F00: "Greek", 0x2000: "Other", 0x3040: "Kana", 0x3100: "Han", 0xAC00: "Hangul", 0xD7B0: "Other", 0xF900: "Han",
    0xFB00: "Latin", 0xFB1D: "Hebrew", 0xFB50: "Arabic", 0xFE80: "Arabic", 0xFF00: "Latin", 0x10000: "Other", 0x20000: "Han",
}
STARTS = list(SCRIPTS)
WORD = re.compile(r"[^\W\d_]+")


def script(character: str) -> str:
    return SCRIPTS[STARTS[bisect(STARTS, ord(character)) - 1]]


def trigrams(word: str) -> list[str]:
    padded = f" {word} "
    return [padded[i : i + 3] for i in range(len(padded) - 2)]


class WordScores(dict):
    """Row of ``scores`` for each word seen; new words are scored when first looked up."""

    def __init__(self, counts: list[tuple[str, str, int]]):
        super().__init__()
        self.languages = sorted({language for language, _, _ in counts})
        at = {language: i for i, language in enumerate(self.languages)}
        table = defaultdict(lambda: np.zeros(len(at)))
        scripts = defaultdict(lambda: np.zeros(len(at)))
        for language, trigram, n in counts:
            table[trigram][at[language]] += n
            scripts[script(trigram[1])][at[language]] += n
        totals = sum(scripts.values())
        self.floor = np.log(0.5 / (totals + len(table)))
        self.trigrams = {t: np.log((n + 0.5) / (totals + len(table))) for t, n in table.items()}
        #: Scripts that make up a hundredth of a language's trigrams count as written in it.
        self.possible = {s: n >= 0.01 * totals for s, n in scripts.items() if (n >= 0.01 * totals).any()}
        self.scores = np.empty((1024, len(at)))

    def __missing__(self, word: str) -> int:
        row = len(self)
        if row == len(self.scores):
            self.scores = np.concatenate([self.scores, np.empty_like(self.scores)])
        found = sum(self.trigrams.get(t, self.floor) for t in trigrams(word))
        possible = self.possible.get(script(word[0]))
        self.scores[row] = found if possible is None else np.where(possible, found, found.min() - 100.0)
        self[word] = row
        return row

    def __reduce__(self):
        return _restore, ({k: v for k, v in self.__dict__.items() if k != "scores"},)


def _restore(state: dict) -> WordScores:
    new = WordScores.__new__(WordScores)
    new.__dict__.update(state, scores=np.empty((1024, len(state["languages"]))))
    return new


def viterbi(scores: np.ndarray, starts: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """Best language of every word. Texts lie one after another in ``scores``, the longest
    first, each with at least one word; step t treats the t-th words of all texts together."""
    labels = np.empty(len(scores), np.int32)
    stay = np.empty(scores.shape, bool)
    change = np.empty(len(scores), np.int32)
    active = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")
    total = scores[starts].copy()
    for t in range(1, lengths[0]):
        at, best = starts[: active[t]] + t, total[: active[t]]
        change[at] = best.argmax(1)
        switched = best.max(1, keepdims=True) - penalty
        stay[at] = best >= switched
        total[: active[t]] = np.maximum(best, switched) + scores[at]
    now = total.argmax(1).astype(np.int32)
    for t in range(lengths[0] - 1, 0, -1):
        at, state = starts[: active[t]] + t, now[: active[t]]
        labels[at] = state
        now[: active[t]] = np.where(stay[at, state], state, change[at])
    labels[starts] = now
    return labels


def learn(docs: DataFrame, max_documents: int = SAMPLE_DOCUMENTS) -> WordScores | None:
    """Trigram scores per value of ``lang``, from a bounded sample of the documents that are
    not held out; None if no document has text and a language."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id")))
    rows = dict(map(tuple, known.groupBy("lang").count().collect()))
    if not rows:
        return None
    share = F.pmod(F.xxhash64(F.lit("language"), "doc_id"), F.lit(SHARES))
    limits = F.create_map(*[F.lit(x) for lang, n in rows.items() for x in (lang, share_limit(max_documents, n))])
    words = (
        known.where(share < F.element_at(limits, F.col("lang")))
        .select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
        .where("word != ''")
        .groupBy("lang", "word")
        .count()
    )
    padded = F.concat(F.lit(" "), F.col("word"), F.lit(" "))
    parts = F.transform(F.sequence(F.lit(1), F.char_length("word")), lambda i: F.substring(padded, i, F.lit(3)))
    counts = words.select("lang", "count", F.explode(parts).alias("part")).groupBy("lang", "part").agg(F.sum("count").alias("n"))
    rank = F.row_number().over(W.partitionBy("lang").orderBy(F.desc("n"), "part"))
    kept = counts.withColumn("rank", rank).where(F.col("rank") <= TRIGRAMS).collect()
    return WordScores([(r["lang"], r["part"], r["n"]) for r in kept]) if kept else None


def spans_of(labels: np.ndarray, letters: np.ndarray, languages: list[str]) -> tuple[str, float, list[dict]]:
    """The language with most letters, its share of them, and the runs of equal labels."""
    edges = [0, *(np.flatnonzero(np.diff(labels)) + 1).tolist(), len(labels)]
    runs = [{"first_word": a, "words": b - a, "lang": languages[labels[a]]} for a, b in zip(edges, edges[1:], strict=False)]
    shares = np.bincount(labels, letters, len(languages)) / letters.sum()
    return languages[shares.argmax()], float(shares.max()), runs


SPANS = pa.list_(pa.struct([("first_word", pa.int32()), ("words", pa.int32()), ("lang", pa.string())]))


def identify(docs: DataFrame, model: WordScores | None, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (share of the letters in spans of that language) and
    ``spans`` (runs of words of one language) for every row.

    Text that is null or has no letter is ``und`` with score 0 and no spans, and so is every
    text if there was nothing to learn from. Repeated rows give repeated results, an empty table
    gives none, and texts are labelled whole, about 2 MB at a time."""
    packed = docs.select(F.col("doc_id").cast("bigint"), "text")
    schema = "doc_id bigint, lang_pred string, score double, spans array<struct<first_word int, words int, lang string>>"
    if model is None:
        return packed.selectExpr("doc_id", f"'{UNKNOWN}' lang_pred", "0D score", "cast(array() as array<struct<first_word int, words int, lang string>>) spans")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(texts: list[str | None]) -> list[tuple[str, float, list[dict]]]:
        scores, rows, letters = shared.value, [], []
        if len(scores) > CACHED_WORDS:
            scores.clear()
        for text in texts:
            words = WORD.findall((text or "").lower())
            words = words if any(c.isalpha() for w in words for c in w) else []
            rows.append(np.fromiter(map(scores.__getitem__, words), np.int64, len(words)))
            letters.append(np.fromiter(map(len, words), np.int64, len(words)))
        lengths = np.array([len(r) for r in rows])
        order = np.argsort(-lengths, kind="stable")[: (lengths > 0).sum()]
        out = [(UNKNOWN, 0.0, [])] * len(texts)
        if len(order):
            ends = np.cumsum(lengths[order])
            labels = viterbi(scores.scores[np.concatenate([rows[i] for i in order])], ends - lengths[order], lengths[order], penalty)
            for i, end in zip(order.tolist(), ends.tolist(), strict=True):
                out[i] = spans_of(labels[end - lengths[i] : end], letters[i], scores.languages)
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in chunks([batch]):
                languages, shares, spans = zip(*label([t.decode() for t in texts]), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(languages), pa.array(shares, pa.float64()), pa.array(spans, SPANS)],
                    ["doc_id", "lang_pred", "score", "spans"],
                )

    return packed.mapInArrow(run, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of all documents; ``held_out`` marks rows that the model never learns from."""
    docs = read(spark, folder, "documents")
    found = identify(docs, learn(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", F.size("spans").alias("n_spans"))
