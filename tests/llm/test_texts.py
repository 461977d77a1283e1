"""Tokens, personal data, toxicity and page texts against the libraries and plain versions."""

from __future__ import annotations

import os
import random
import re
import time
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from wordtide.llm import personal_data
from wordtide.llm.bpe_codec import decode_ids, encode_texts, load_encoding
from wordtide.llm.jobs import document_personal_data
from wordtide.llm.main_text import extract_main_text, main_text, parse_page
from wordtide.llm.personal_data import KINDS, SpanModel, find_personal_data, fit_span_model, mask_personal_data, passes_luhn, pattern_spans
from wordtide.llm.pieces import vocabulary_path
from wordtide.llm.token_counts import TokenCounter, count_tokens
from wordtide.llm.token_files import ids_crc32, read_token_files, write_token_files
from wordtide.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

# Made-up texts with odd spacing, scripts, contractions and special strings.
ODD = ["", " ", "a  b", "a   b \n c", "x<|endoftext|>y", " <|endoftext|> <|endoftext|>", "don't'll ''s", "東京 ñ 12½",
       "\x1c\x85 a　b", "🙂 🙂🙂", "y" * 5000, "\n\n", None]


def _docs(spark, texts):
    # The extra column clashes with an output column of several operators.
    return spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")


def _random_texts(n, letters, seed=3):
    rng = random.Random(seed)
    return ["".join(rng.choice(letters) for _ in range(rng.randint(1, 25))) for _ in range(n)]


def test_token_counts_equal_the_library(spark):
    path = vocabulary_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    counter = TokenCounter(open(path, "rb").read())
    for text in _random_texts(3000, ["a", "bc", " ", "  ", "\n", "'s", "é", "1", ".", "<|endoftext|>", "\xa0", "the "]):
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids), repr(text)
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(_docs(spark, ODD), path).collect()}
    for i, text in enumerate(ODD):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert got[i] == (len((text or "").encode()), n, n > 1024)


def test_ids_round_trip_and_equal_the_library(spark):
    path = vocabulary_path("byte_bpe_multi_50k.tiktoken")
    library = load_encoding(open(path, "rb").read())
    texts = ODD + _random_texts(500, ["a", "bc", " ", "\n", "'s", "é", "1", ".", "\t", "東"])
    rows = decode_ids(encode_texts(_docs(spark, texts), path), path).collect()
    for r in rows:
        assert list(r.ids) == library.encode_ordinary(texts[r.doc_id] or "")
        assert bytes(r.decoded).decode() == (texts[r.doc_id] or "")


def test_token_files_hold_ids_in_order(spark, tmp_path):
    path = vocabulary_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = ODD + _random_texts(200, ["a ", "bc", " ", "\n", "the "])
    write_token_files(_docs(spark, texts).repartition(5), path, str(tmp_path / "tokens"))
    stored = read_token_files(spark, str(tmp_path / "tokens"))
    got = {r.doc_id: r for r in stored.withColumn("crc", ids_crc32("tokens")).collect()}
    start = 0
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        assert (got[i].start, got[i].n_tokens, list(got[i].tokens)) == (start, len(ids), ids)
        assert got[i].crc == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def _plain_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(x) <= 255 for x in m[0].split("."))]
    found += [("card", *m.span()) for m in re.finditer(r"[0-9]([ -]?[0-9])+", text)
              if 12 <= len(digits(m)) <= 19 and passes_luhn(digits(m))]
    found += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def test_personal_data_patterns_and_model(spark):
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")
    letters = [*"0123456789", "25", "255", ".", ".", "-", " ", "@", "a", "b.c", "+", "(", "\n", "é", "4111111111111111"]
    for text in _random_texts(20_000, letters):
        assert pattern_spans(text) == _plain_spans(text), repr(text)
    # Made-up data for the test.
    docs = _docs(spark, ["mail bo@x.org or +1 (523) 555-1055", "", None, "plain"])
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in find_personal_data(docs, SpanModel({})).collect()}
    assert found == {0: [("email", 5, 13), ("phone", 17, 34)], 1: [], 2: [], 3: []}
    masked = {r.doc_id: r.text for r in mask_personal_data(docs, fit_span_model([])).collect()}
    assert masked == {0: "mail <email> or <phone>", 1: "", 2: None, 3: "plain"}


def test_toxic_passages_are_maximal_segments_and_labels_are_learnt(spark):
    model = ToxicityModel({"bad": 3.0, "vile": 2.0}, other=-1.0)
    assert model.passages("bad x vile y y y y y bad".split()) == [(0, 2, 4.0), (8, 8, 3.0)]
    assert model.passages([]) == []
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    # Made-up texts: a third hold made-up insults and are labelled so.
    texts = [" ".join(rng.choices(words, k=60) + (["grobbel", "snark"] if i % 3 == 0 else [])) for i in range(400)] + ["", None]
    docs = _docs(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)] + [(300, None), (None, 1)], "doc_id long, toxic int")
    scored = {r.doc_id: r for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()}
    assert all(scored[i].predicted == int(i % 3 == 0) for i in range(300, 400))
    assert scored[400].predicted == scored[401].predicted == 0 and 0 <= scored[400].score <= 1
    none = fit_toxicity(docs, labels.where("toxic = 2"))
    assert not none.log_odds and score_toxicity(docs, none).where("predicted = 1").isEmpty()


@pytest.mark.parametrize("html, text", [
    ("", ""), ("plain", "plain"), ("<p>a &amp; b\n c", "a & b c"),
    ("<nav><a href=x>Menu</a></nav><article><h1>Title</h1><p>One, <b>two<br>three<p>Four.</article><footer>End</footer>",
     "Title\nOne, two three\nFour."),
    ("<div id=main><p>Text, long enough, to win.</p><div class='user-comments'><p>First, me, too, yes!</p></div></div>"
     "<script>var a = '<p>no</p>'</script>", "Text, long enough, to win.")])
def test_main_text(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("around", [
    "div class='content has-sidebar'", "div class=with-sidebar", "div class='post comments-open'", "main class=with-sidebar",
    "article class='post comments-open'"])
def test_main_text_in_elements_named_by_what_they_contain(around):
    comments = "<div class=comments>" + "<p>A comment, longer, than all the rest, of the page.</p>" * 9 + "</div>"
    article = "<h1>Title</h1><p>Some text, long enough, to be an article.</p><p>And more of it, here.</p>"
    side = "<div class=sidebar><p>Beside it.</p></div>"
    want = "Title\nSome text, long enough, to be an article.\nAnd more of it, here."
    for inner in (article + side, article + side + comments):
        assert main_text(f"<body><{around}>{inner}</{around.split()[0]}><footer><p>(c)</p></footer></body>") == want
    assert main_text(f"<body><div>{article}</div>{comments}</body>") == want


def test_main_text_of_null_pages(spark):
    pages = spark.createDataFrame([(1, None), (2, "<p>é</p>")], "page_id long, html string")
    assert [(r.text, r.n_chars) for r in extract_main_text(pages).orderBy("page_id").collect()] == [("", 0), ("é", 1)]


def test_personal_data_job_counts_each_kind(spark, tmp_path):
    # Made-up addresses and numbers.
    texts = ["write to ann@mail.example or bob@mail.example, host 10.0.0.7", "call +44 20 7946 0958", "", None,
             "card 4111 1111 1111 1111"]
    _docs(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in document_personal_data(spark, str(tmp_path)).collect()}
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for _, r in sorted(rows.items())] == [
        (2, 1, 0, 0), (0, 0, 0, 1), (0, 0, 0, 0), (0, 0, 0, 0), (0, 0, 1, 0)]
    assert rows[4].spans == "card:5:24" and rows[2].spans == ""


def test_broken_pages_and_long_lists_take_linear_time():
    started = time.monotonic()
    assert len(parse_page("<a " * 300_000).children[0]) == 900_000
    assert parse_page("<b>" * 30_000 + "<p>deep" + "</b>" * 30_000).children
    assert parse_page("<p>x</p> tail <!-- open").children[-1] == " tail "
    addresses = " ".join(f"user{i}@example.org" for i in range(20_000))  # made up for the test
    assert len(personal_data.find_spans(addresses, personal_data.SpanModel({}))[1]) == 20_000
    assert time.monotonic() - started < 60


def test_places_share_what_a_span_may_hold():
    # A made-up number list without spaces: any ten neighbouring digits lie whole in one piece.
    text = ",".join(str(1000 + i) for i in range(900))
    pieces = [(p.start, p.start + len(p.text)) for p in personal_data.places(text)]
    assert len(pieces) > 5 and pieces[-1][1] == len(text)
    assert all(any(a <= at and at + 20 <= b for a, b in pieces) for at in range(len(text) - 20))
