"""The stages of the corpus pipeline on rows whose ids are null or repeated. All texts are made up."""

from __future__ import annotations

import random
from collections import defaultdict

from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

import corpus_pipeline


def test_rows_without_an_id_of_their_own_stay(spark, tmp_path):
    draw = random.Random(8)
    texts = [" ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(40)) for _ in range(7)]
    data = [(i, t, "en", "x", len(t)) for i, t in zip([None, None, None, 4, 4, 5, 6], texts)] + [(9, texts[5], "en", "x", len(texts[5]))]
    docs = spark.createDataFrame(data, "doc_id long, text string, lang string, source string, n_chars long")
    items = [(1, texts[0])]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    expected = sorted((str(i), t) for i, t, *_ in data[:7])
    for stage in (corpus_pipeline.known_language, corpus_pipeline.one_of_near_copies, corpus_pipeline.without_repeats):
        docs = stage(spark, docs, str(tmp_path))
        if stage is not corpus_pipeline.known_language:
            assert sorted((str(r.doc_id), r.text) for r in docs.collect()) == expected
    clean = corpus_pipeline.without_benchmarks(spark, docs, str(tmp_path))
    assert sorted((str(r.doc_id), r.text) for r in clean.collect()) == sorted(x for x in expected if x[1] != texts[0])


def test_sequences_hold_the_texts_that_all_stages_keep(spark, tmp_path, monkeypatch):
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefghij", k=5)) for _ in range(300)]
    english = "the house and the garden were quiet that night"
    texts = [f"{english} {' '.join(draw.choices(words, k=40))}" for _ in range(12)]
    data = [(i, t, "en", "x", len(t or ""), 7, "clash", "clash") for i, t in enumerate([*texts, texts[3], None, ""])]
    columns = "doc_id long, text string, lang string, source string, n_chars long, row_number int, language string, left string"
    spark.createDataFrame(data, columns).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, texts[5])], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    ids = {w: n + 3 for n, w in enumerate(sorted({*words, *english.split()}))}
    tokenizer = Tokenizer(models.WordLevel({"[UNK]": 0} | ids, unk_token="[UNK]"))
    tokenizer.normalizer, tokenizer.pre_tokenizer = normalizers.Lowercase(), pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "word_bpe_49k.json"))
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    docs = corpus_pipeline.table(spark, str(tmp_path), "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == [c.split()[0] for c in columns.split(", ")]
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept) == set(range(12)) - {5} and all(r.row_number == 7 and r.left == "clash" for r in docs.collect())
    pieces = defaultdict(list)
    for r in sorted(corpus_pipeline.run(spark, str(tmp_path)).collect(), key=lambda r: r.start):
        assert len(r.ids) == r.length
        pieces[r.doc_id] += r.ids
    assert pieces == {i: [*(ids.get(w, 0) for w in t.split()), 2] for i, t in kept.items()}
