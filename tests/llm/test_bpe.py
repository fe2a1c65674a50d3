import hashlib
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cabflow.llm.bpe import TOKENIZER_FILE, Bpe, round_trip, token_digests
from tests.llm.rows import ODD_TEXTS, documents, table, with_clashing_columns

PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
LIBRARY = Tokenizer.from_file(PATH)
with open(PATH, encoding="utf-8") as file:
    OWN = Bpe(file.read())


def expected(text):
    ids = LIBRARY.encode(text or "", add_special_tokens=False).ids
    decoded = LIBRARY.decode(ids, skip_special_tokens=False)
    return len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()


def test_all_documents_as_the_library_does(spark, sf001):
    want = {r["doc_id"]: expected(r["text"]) for r in table(sf001, "documents")}
    assert {r[0]: tuple(r[1:]) for r in token_digests(spark, sf001).collect()} == want


@settings(max_examples=500, deadline=None)
@given(st.text(st.characters(exclude_categories=["Cs"])) | st.text("ab '\n\tstre<|endofx>1é　՘"))
def test_any_text(text):
    ids = LIBRARY.encode(text, add_special_tokens=False).ids
    assert OWN.encode(text) == ids
    assert OWN.decode(ids) == LIBRARY.decode(ids, skip_special_tokens=False) == text


def test_odd_rows(spark):
    texts = [*ODD_TEXTS, "a<|endoftext|>b <|endoftext|>", "ab" * 50_000]
    rows = round_trip(with_clashing_columns(documents(spark, texts)), PATH).collect()
    assert {r["doc_id"]: tuple(r)[1:4] for r in rows} == {i: expected(t) for i, t in enumerate(texts)}
    assert round_trip(documents(spark, [None]).limit(0), PATH).count() == 0
