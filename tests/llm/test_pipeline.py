"""The whole corpus pipeline on a small built folder."""

from __future__ import annotations

import random

import corpus_pipeline


def test_pipeline(spark, tmp_path):
    rng = random.Random(31)
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(600)]
    words = lambda n: " ".join(rng.choices(vocabulary, k=n))
    item, copied = words(40), words(80)
    # Made-up texts: toxic ones are those with the invented words "vlix" and "grolm".
    texts = [words(60) + (" vlix grolm vlix grolm vlix " if i % 3 == 0 else "") for i in range(240)]
    special = {1000: copied, 1001: copied, 1002: words(30) + " " + item + " " + words(30), 1003: None, 1004: "",
               1005: words(50) + " write to someone@example.org", 1006: words(4000)}
    rows = [(i, t, "en", "s", len(t or "")) for i, t in [*enumerate(texts), *special.items()]]
    for name, data, schema in (
            ("documents", rows, "doc_id long, text string, lang string, source string, n_chars long"),
            ("labels", [(i, 1, int(i % 3 == 0)) for i in range(240)], "doc_id long, quality int, toxic int"),
            ("benchmark", [(1, item)], "item_id long, text string")):
        spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert all(r.round_trip and r.n_tokens == len(r.ids) for r in kept.values())
    assert [i in kept for i in special] == [True, False, False, True, False, True, True]
    assert kept[1003].n_tokens == 0 and "<email>" in corpus_pipeline.mask_private(
        spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path)).where("doc_id = 1005").first()["text"]
    toxic = [i in kept for i in range(0, 240, 3)]
    assert sum(toxic) < 8 and all(i in kept for i in range(240) if i % 3)
