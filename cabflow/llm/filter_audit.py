"""Show how filters of a corpus interact: what each removes in every order they can run in.

Every document is reduced to the set of filters that it fails, and documents are counted per
part and set; from there on the work no longer depends on their number. The counts of a part
form a decision diagram: each level asks one filter, each node holds the count of all below
it, and equal branches without documents fall away. Swapping two neighbouring levels gives the
diagram of the next order, and the path on which every filter is passed holds what stays after
each step.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.tables import read

WHITE_SPACE = r"[\x20\x09-\x0D]+"
LAST = 2**63 - 1

#: A node: counts of the documents below it, the branch that passes and the branch that fails.
#: Below the last level there are only counts; a branch without documents is None.
Node = tuple | None


def node(passed: Node, failed: Node) -> Node:
    below = [branch[0] for branch in (passed, failed) if branch]
    return (tuple(map(sum, zip(*below))), passed, failed) if below else None


def build(counts: dict[int, tuple], levels: int, level: int = 0, mask: int = 0) -> Node:
    """The diagram of ``counts`` by failure mask; bit ``i`` of a mask belongs to level ``i``."""
    if level == levels:
        return (counts[mask],) if mask in counts else None
    return node(build(counts, levels, level + 1, mask), build(counts, levels, level + 1, mask | 1 << level))


def swap(diagram: Node, level: int) -> Node:
    """The diagram that asks the filter of ``level`` after the next one."""
    if diagram is None:
        return None
    _, passed, failed = diagram
    if level:
        return node(swap(passed, level - 1), swap(failed, level - 1))
    (_, pp, pf), (_, fp, ff) = passed or (0, None, None), failed or (0, None, None)
    return node(node(pp, fp), node(pf, ff))


def neighbour_swaps(n: int) -> Iterator[int]:
    """Places whose swap with the next one leads through all orders of ``n`` things, each once:
    the last thing walks to one end and back, and the others take a step at every turn."""
    if n < 2:
        return
    walk = range(n - 1)
    turns = neighbour_swaps(n - 1)
    for i in range(1 << 62):
        yield from walk if i % 2 else reversed(walk)
        turn = next(turns, None)
        if turn is None:
            return
        yield turn if i % 2 else turn + 1


def steps(counts: dict[int, tuple], filters: str) -> Iterator[tuple[str, list[tuple[tuple, tuple]]]]:
    """Every order of the filters with what each step keeps and removes."""
    diagram, order = build(counts, len(filters)), list(filters)
    none = (0,) * len(next(iter(counts.values())))
    for place in [None, *neighbour_swaps(len(filters))]:
        if place is not None:
            diagram = swap(diagram, place)
            order[place], order[place + 1] = order[place + 1], order[place]
        path, at = [], diagram
        for _ in filters:
            _, at, failed = at or (0, None, None)
            path.append((at[0] if at else none, failed[0] if failed else none))
        yield "".join(order), path


def interactions(docs: DataFrame, fails: dict[str, Column], lost: dict[str, Column]) -> DataFrame:
    """One row per ``part`` of ``docs``, order of the filters and step.

    ``fails`` maps one letter per filter to whether a document fails it (null: it passes) and
    ``lost`` names further counts of removed documents. ``kept`` are left after the step and
    ``removed`` by it; ``redundant`` fail its filter but went before, ``unique_fails`` fail no
    other; ``shapley`` adds up what the filter removes over all orders. Repeated rows count each
    time, a null part is the empty string, and an empty table has no parts. The number of orders
    grows with the factorial of the filters: meant for up to seven."""
    filters = "".join(fails)
    mask = reduce(add, (F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(fails.values())))
    counts = docs.groupBy(F.coalesce("part", F.lit("")).alias("part"), mask.alias("mask")).agg(
        F.count(F.lit(1)).alias("documents"), *(F.count_if(c).alias(name) for name, c in lost.items())
    )
    names = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *lost, "shapley"]
    types = {"part": "string", "filter_order": "string", "step": "int"}

    def audit(found: pd.DataFrame) -> pd.DataFrame:
        by_mask = {r[1]: tuple(r[2:]) for r in found.itertuples(index=False)}
        paths = dict(steps(by_mask, filters))
        removed = {f: [path[order.index(f)][1][0] for order, path in paths.items()] for f in filters}
        first = {order[0]: path[0][1][0] for order, path in paths.items()}
        last = {order[-1]: path[-1][1][0] for order, path in paths.items()}
        return pd.DataFrame(
            [
                (found["part"].iloc[0], order, i + 1, kept[0], gone[0], first[f] - gone[0], last[f], *gone[1:], sum(removed[f]))
                for order, path in paths.items()
                for i, (f, (kept, gone)) in enumerate(zip(order, path))
            ],
            columns=names,
        )

    return counts.groupBy("part").applyInPandas(audit, ", ".join(f"`{n}` {types.get(n, 'bigint')}" for n in names))


def with_first_copies(docs: DataFrame) -> DataFrame:
    """``docs`` (``id``, ``digest`` and others) with ``is_copy``: a smaller id has the same digest.

    The smallest id per digest is found first; joining on digest and id together spreads even a
    text that a third of all rows share."""
    first = docs.groupBy("digest").agg(F.min("id").alias("id")).withColumn("_first", F.lit(True))
    return docs.join(first, ["digest", "id"], "left").withColumn("is_copy", F.col("_first").isNull()).drop("_first")


def text_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The interplay of five common text filters per language.

    A: under 100 words; B: under four fifths of the words differ; C: over a tenth of the
    characters are capitals A-Z; D: a character of ``#$%&*|``; E: copy of a document with a
    smaller id. Null text is empty; rows without an id come after all others; a document
    labelled more than once counts with its highest labels."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    measured = docs.select(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(LAST)).alias("id"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.col("lang").alias("part"),
        F.size(words).alias("words"),
        F.size(F.array_distinct(words)).alias("distinct_words"),
        F.regexp_count(text, F.lit("[A-Z]")).alias("capitals"),
        F.char_length(text).alias("characters"),
        text.rlike("[#$%&*|]").alias("has_symbols"),
    )
    fails = {
        "A": F.col("words") < 100,
        "B": 100 * F.col("distinct_words").cast("bigint") < 80 * F.col("words").cast("bigint"),
        "C": 100 * F.col("capitals").cast("bigint") > 10 * F.col("characters").cast("bigint"),
        "D": F.col("has_symbols"),
        "E": F.col("is_copy"),
    }
    flags = measured.select("id", "digest", "part", *(c.alias(f) for f, c in fails.items() if f != "E"))
    known = labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("bigint").alias("id")).agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    labelled = with_first_copies(flags).join(known, "id", "left")
    return interactions(
        labelled,
        {f: F.col("is_copy" if f == "E" else f) for f in fails},
        {"good_lost": F.col("quality") == 1, "toxic_lost": F.col("toxic") == 1},
    )


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """All documents and labels: what five text filters remove per language, in every order."""
    return text_filters(read(spark, folder, "documents"), read(spark, folder, "labels"))
