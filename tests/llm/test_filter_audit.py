import re
from itertools import permutations
from math import factorial

from pyspark.sql import functions as F

from cabflow.llm.filter_audit import document_filter_audit, interactions, neighbour_swaps, text_filters
from tests.llm.rows import ODD_TEXTS, documents, table, with_clashing_columns


def failures(rows):
    """Each document's part, failed filters and labels, found text by text."""
    seen, out = set(), []
    for r in sorted(rows, key=lambda r: r["doc_id"]):
        text = r["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": text in seen,
        }
        seen.add(text)
        out.append((r["lang"] or "", {f for f, x in failed.items() if x}, r.get("quality") == 1, r.get("toxic") == 1))
    return out


def run_filters(found, filters="ABCDE"):
    """Every order of the filters, run one after the other over the documents."""
    out = {}
    for part in {p for p, *_ in found}:
        own = [d for d in found if d[0] == part]
        total = dict.fromkeys(filters, 0)
        for order in permutations(filters):
            left, gone = own, []
            for step, f in enumerate(order, 1):
                removed = [d for d in left if f in d[1]]
                redundant = sum(f in d[1] for d in gone)
                gone, left = gone + removed, [d for d in left if f not in d[1]]
                total[f] += len(removed)
                unique = sum(d[1] == {f} for d in own)
                out[part, "".join(order), step] = [len(left), len(removed), redundant, unique, sum(d[2] for d in removed), sum(d[3] for d in removed)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(total[order[step - 1]])
    return out


def as_dict(df):
    return {tuple(r[:3]): list(r[3:]) for r in df.collect()}


def test_whole_table_equals_running_the_filters(spark, sf001):
    labels = {r["doc_id"]: r for r in table(sf001, "labels")}
    rows = [labels.get(r["doc_id"], {}) | r for r in table(sf001, "documents")]
    assert as_dict(document_filter_audit(spark, sf001)) == run_filters(failures(rows))


def test_neighbour_swaps_reach_every_order():
    for n in range(7):
        order, seen = list(range(n)), {tuple(range(n))}
        for i in neighbour_swaps(n):
            order[i], order[i + 1] = order[i + 1], order[i]
            seen.add(tuple(order))
        assert len(seen) == factorial(n)


def test_odd_rows(spark):
    docs = with_clashing_columns(documents(spark, [*ODD_TEXTS, "a", "a"]))
    none = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    rows = [{"doc_id": i, "text": t, "lang": None} for i, t in enumerate([*ODD_TEXTS, "a", "a"])]
    assert as_dict(text_filters(docs, none)) == run_filters(failures(rows))
    assert text_filters(docs.limit(0), none).count() == 0
    # Two whole copies of the first document pass as one; rows without an id come after it.
    first = docs.where("doc_id = 4")
    same = first.union(first).union(first.withColumn("doc_id", F.lit(None).cast("bigint")))
    labels = spark.createDataFrame([(4, 0, None), (4, 1, None), (None, 1, 1)], "doc_id bigint, quality int, toxic int")
    found = as_dict(text_filters(same, labels))
    assert found["", "EABCD", 1][:2] == [2, 1]
    assert found["", "ABCDE", 1][1:6] == [3, 0, 2, 2, 0]


def test_other_filters_and_parts(spark):
    rows = spark.range(1000).select((F.col("id") % 3).cast("string").alias("part"), "id")
    fails = {"x": F.col("id") % 2 == 0, "y": F.when(F.col("id") % 5 > 0, F.col("id") % 5 == 1)}
    found = as_dict(interactions(rows, fails, {}))
    own = [(str(i % 3), {f for f, x in (("x", i % 2 == 0), ("y", i % 5 == 1)) if x}, 0, 0) for i in range(1000)]
    assert found == {k: v[:4] + v[6:] for k, v in run_filters(own, "xy").items()}
