"""The corpus operators against brute force over small tables that hold odd rows. All texts are made up."""

from __future__ import annotations

import base64
import hashlib
import json
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from eventloom.llm import language_model
from eventloom.llm.bm25 import benchmark_hits
from eventloom.llm.language_model import score_documents
from eventloom.llm.languages import identify_languages
from eventloom.llm.near_vectors import link_vectors
from eventloom.llm.packing import pack_documents
from eventloom.llm.quality import score_quality
from eventloom.llm.simhash import simhash_components
from eventloom.llm.suffix_ranks import drop_repeated_spans
from eventloom.llm.suffix_trees import drop_repeated_words
from eventloom.llm.texts import Slices
from eventloom.llm.warc import archived_pages, read_archives, write_pages

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, score string, place string"


def sentence(draw: random.Random, n: int) -> str:
    return " ".join(draw.choice(["river", "Stone", "walks", "élan", "of", "the", "7", "green,", "door"]) + draw.choice("abcdefgh") for _ in range(n))


def rows() -> list[tuple]:
    draw = random.Random(5)
    shared = sentence(draw, 60)
    texts = [None, "", " \n\t", "x", "a" * 300, "ab " * 200, "ab " * 200, shared, sentence(draw, 30) + " " + shared + "\n" + sentence(draw, 25),
             shared + ".", sentence(draw, 5000)] + [sentence(draw, draw.randint(1, 90)) for _ in range(30)]
    return [(i, t, "clash", "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), DOCS).repartition(3)


def test_bytes_of_earlier_documents_go(docs):
    first: dict[bytes, int] = {}
    data = {d: (t or "").encode() for d, t, *_ in rows()}
    for d, b in data.items():
        for i in range(len(b) - 49):
            first.setdefault(b[i:i + 50], d)
    for r in drop_repeated_spans(docs).collect():
        b = data[r.doc_id]
        gone = bytearray(len(b))
        for i in range(len(b) - 49):
            if first[b[i:i + 50]] < r.doc_id:
                gone[i:i + 50] = b"\1" * 50
        left = bytes(x for x, y in zip(b, gone) if not y)
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(b), sum(gone), len(re.findall(b"\1+", bytes(gone))))
        assert r.kept_sha256 == hashlib.sha256(left).hexdigest()


def test_words_that_started_earlier_go(docs):
    seen, expected = set(), {}
    for d, t, *_ in rows():
        found = WORD.findall(t or "")
        gone = [False] * len(found)
        for i in range(len(found) - 19):
            key = tuple(found[i:i + 20])
            if key in seen:
                gone[i:i + 20] = [True] * 20
            seen.add(key)
        left = " ".join(w for w, g in zip(found, gone) if not g)
        expected[d] = (len(found), sum(gone), hashlib.sha256(left.encode()).hexdigest())
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in drop_repeated_words(docs).collect()} == expected


def test_different_texts_behind_a_common_passage_stay(spark):
    footer = b"all rights of this made-up notice stay with the people who wrote it."
    tails = np.unique(np.random.default_rng(4).integers(97, 123, (400_000, 10), np.uint8), axis=0)
    ends = np.hstack([np.tile(np.frombuffer(footer[-15:], np.uint8), (len(tails), 1)), tails])
    at = np.arange(len(ends)) * 25
    high = Slices(ends.ravel()).of(at, at + 25) >> np.uint64(32)
    _, group, size = np.unique(high, return_inverse=True, return_counts=True)
    alike = [t.tobytes().decode() for t in tails[size[group] > 1]]
    assert len(alike) >= 2
    data = [(i, footer.decode() + t) for i, t in enumerate(alike)]
    left = {r.doc_id: r.text for r in drop_repeated_spans(spark.createDataFrame(data, "doc_id long, text string")).collect()}
    assert all(left[i].endswith(t[-5:]) for i, t in enumerate(alike))


def test_fingerprints_and_their_groups(docs):
    prints = {}
    for d, t, *_ in rows():
        found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(found[i:i + 3]), 42) for i in range(max(1, len(found) - 2))] if found else []
        prints[d] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {d: d for d in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_components(docs, block=4).collect()}
    assert got == {d: (f"{p:016x}", group[d]) for d, p in prints.items()}


def test_vectors_link_by_cosine(spark):
    draw = random.Random(3)
    base = [[draw.gauss(0, 1) for _ in range(16)] for _ in range(40)]
    near = [[x + draw.gauss(0, 0.1) for x in v] for v in base[:20]]
    vectors = base + near + [base[0], [3 * x for x in base[1]], None, [], [0.0] * 16, [None] * 16, [math.nan] * 16, [1.0] * 3]
    data = [(i, v) for i, v in enumerate(vectors)]

    def cosine(a, b):
        return sum(x * y for x, y in zip(a, b)) / math.sqrt(sum(x * x for x in a) * sum(x * x for x in b))

    usable = [i for i, v in data if v and len(v) == 16 and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    links = Counter(a for a in usable for b in usable if a != b and cosine(vectors[a], vectors[b]) >= 0.95)
    got = {r.vec_id: r for r in link_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>"), cell=16).collect()}
    assert {i: got[i].n_links for i in got} == {i: links[i] for i in got} and len(got) == len(data)
    assert got[40].component_id == 0 and not got[40].kept and got[0].kept


def test_pieces_hold_every_id_once(docs):
    words = {w: n + 3 for n, w in enumerate(sorted({x for _, t, *_ in rows() for x in re.findall(r"\w+|[^\w\s]+", (t or "").lower())}))}
    tokenizer = Tokenizer(models.WordLevel({"[UNK]": 0} | words, unk_token="[UNK]"))
    tokenizer.normalizer = normalizers.Lowercase()
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    pieces = sorted(pack_documents(docs, tokenizer.to_str(), window=256).collect(), key=lambda r: (r.doc_id, r.start))
    for d, t, *_ in rows():
        ids, at = [*tokenizer.encode(t or "").ids, 2], 0
        for r in (p for p in pieces if p.doc_id == d):
            part = b"".join(x.to_bytes(4, "little") for x in ids[at:at + r.length])
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(part))
            at += r.length
        assert at == len(ids)
    ends = Counter()
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 256 and len(ends) <= sum(ends.values()) / 256 * 1.1 + 1
    assert json.loads(tokenizer.to_str())


def test_archives_give_pages_back(spark, tmp_path):
    pages = [(3, "http://a.example/x y", "same"), (1, None, "same"), (2, "u", "WARC/1.1\r\n\r\n"), (4, "u", None), (5, "u", ""), (None, "u", "é"), (6, "u", "same")]
    write_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "archives"))
    archives = read_archives(spark, str(tmp_path / "archives"))
    first = {"same": 1, "": 4}
    expected = set()
    for i, _, h in pages:
        data = (h or "").encode()
        again = first.get(h or "", i) != i
        expected.add((i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if again else "response", first[h or ""] if again else None))
    assert {tuple(r) for r in archived_pages(archives).collect()} == expected
    assert archives.filter("record_type = 'revisit'").count() == 3


def test_likelihood_counts_and_gain(docs):
    def tokens(t):
        return [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None]

    counts = Counter(x for d, t, *_ in rows() if zlib.crc32(str(d).encode()) % 7 != 2 for x in tokens(t))
    total, size = sum(counts.values()), len(counts)
    got = {r.doc_id: r for r in score_documents(docs, common=20, singles=5, endings=6).collect()}
    for d, t, *_ in rows():
        base = sum(math.log10((counts[x] + 1) / (total + size + 1)) for x in tokens(t))
        assert got[d].base_score == pytest.approx(base) and got[d].train_tokens == total
        assert got[d].n_known == sum(counts[x] > 0 for x in tokens(t)) and got[d].score < 0


def test_network_learns_from_every_training_document(spark, monkeypatch):
    seen = spark.sparkContext.accumulator(0)
    learn = language_model.learn

    def counted(model, blocks, rate):
        tokens = learn(model, blocks, rate)
        seen.add(tokens)
        return tokens

    monkeypatch.setattr(language_model, "learn", counted)
    texts = spark.range(4000).selectExpr("id doc_id", "concat('river ', id % 7, ' stone') text")
    got = score_documents(texts, common=20, singles=5, endings=6).first()
    assert got.train_tokens > 4 * 3000 and seen.value == 2 * got.train_tokens


def test_network_slopes_and_gain_over_word_counts(spark):
    draw = np.random.default_rng(5)
    model = language_model.Recurrent({k: 3 * v + 0.1 for k, v in language_model.Recurrent.fresh(7, 5).parts.items()})
    before, target, start = draw.integers(0, 7, (6, 4)), draw.integers(0, 7, (6, 4)), np.zeros((4, 5), np.float32)

    def loss():
        h, out = start, 0.0
        for b, t in zip(before, target):
            h = model.step(b, h)[0]
            out -= float(model.log_chances(h, t).sum())
        return out / before.size

    slopes, _ = model.gradients(before, target, start)
    for name, part in model.parts.items():
        for at in [tuple(draw.integers(0, part.shape)) for _ in range(6)]:
            part[at] += 0.01
            up = loss()
            part[at] -= 0.02
            assert slopes[name][at] == pytest.approx((up - loss()) / 0.02, abs=1e-3)
            part[at] += 0.01
    texts = spark.range(0, 2000, 1, 1).selectExpr("id doc_id", "repeat(concat('river ', id % 7, ' stone '), 20) text")
    unseen = [r for r in score_documents(texts, common=20, singles=9, endings=6).collect() if r.held_out]
    assert len(unseen) > 200 and sum(r.score for r in unseen) > 0.5 * sum(r.base_score for r in unseen)


@pytest.mark.parametrize("size", [1, 40])
def test_network_chances_sum_to_one_in_blocks_of_any_size(size):
    draw = np.random.default_rng(6)
    model = language_model.Recurrent({k: size * v for k, v in language_model.Recurrent.fresh(7, 5).parts.items()})
    model.parts["bias"] += np.arange(7, dtype=np.float32) * size
    h = draw.uniform(-1, 1, (50, 5)).astype(np.float32)
    chances = [model.log_chances(h, np.full(50, c), rows=8) for c in range(7)]
    assert np.exp(chances).sum(axis=0) == pytest.approx(1, abs=1e-4)
    assert chances[3] == pytest.approx(model.log_chances(h, np.full(50, 3)), abs=1e-4)


@pytest.mark.parametrize("together", [1, 3, 100])
def test_rows_score_alike_alone_and_together(together):
    draw = np.random.default_rng(7)
    model = language_model.Recurrent({k: 5 * v for k, v in language_model.Recurrent.fresh(7, 5).parts.items()})
    rows = [draw.integers(0, 7, n) for n in (4, 1, 90, 0, 4, 33)]
    expected = []
    for row in rows:
        h, before, total = np.zeros((1, 5), np.float32), np.array([language_model.END]), 0.0
        for c in row:
            h, before = model.step(before, h)[0], np.array([c])
            total += float(model.log_chances(h, before)[0])
        expected.append(total / math.log(10))
    got = language_model.class_log10(model, np.concatenate(rows), np.cumsum([0, *map(len, rows)]), together=together)
    assert got == pytest.approx(expected, abs=1e-4)


def test_texts_of_several_megabytes_pass_the_network_together(spark, monkeypatch):
    passes = spark.sparkContext.accumulator(0)
    class_log10 = language_model.class_log10

    def counted(*args):
        passes.add(1)
        return class_log10(*args)

    monkeypatch.setattr(language_model, "class_log10", counted)
    texts = spark.range(0, 4, 1, 1).selectExpr("id doc_id", "concat(repeat('a', 4200000), repeat(' river', 20)) text")
    got = score_documents(texts, common=20, singles=5, endings=6).collect()
    assert [r.n_tokens for r in got] == [22] * 4 and len({r.score for r in got}) == 1 and passes.value == 1


def test_benchmark_items_are_found_and_clean_texts_are_not(spark, docs):
    item = "which bridge crosses the slow northern water near the old mill the answer is the narrow iron one"
    leaked = spark.createDataFrame([(100, f"Before it {item.upper()} and after", "", ""), (101, item[:40], "", "")], DOCS)
    items = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in benchmark_hits(docs.unionAll(leaked), items).collect()] == [(100, 7)]
    assert benchmark_hits(docs, items.limit(0)).count() == 0


def test_languages_from_text_and_host(spark):
    some = {"en": "the house and the garden were quiet that night", "de": "das haus und der garten waren in der nacht still"}
    data = [(i, some[k] * 3, k, f"{k}.example.{k}") for i, k in enumerate(["en", "de"] * 20)]
    data += [(90, some["de"], "en", "de.example.de"), (91, None, "en", "x"), (92, "12 34", None, None), (93, some["en"], None, None)]
    got = {r.id: (r.language, r.accepted) for r in identify_languages(spark.createDataFrame(data, "id long, text string, declared string, host string")).collect()}
    assert got[90] == ("de", True) and got[91] == got[92] == (None, False) and got[93] == ("en", True) and len(got) == len(data)


def test_rare_languages_count_in_large_tables(spark):
    some = {"en": "the house and the garden were quiet that night ", "cy": "roedd y tŷ a'r ardd yn dawel y noson honno "}
    data = [(i, some["en"] * 3, "en", "x") for i in range(2500)] + [(i, some["cy"] * 60, "cy_GB", "x") for i in (9000, 9001)]
    data += [(9002, some["cy"] * 60, "und", "x"), (9003, some["en"] * 3, "xx", "x")]
    found = identify_languages(spark.createDataFrame(data, "id long, text string, declared string, host string"))
    got = {r.id: (r.language, r.accepted) for r in found.filter("id >= 9000 or id = 0").collect()}
    assert got == {0: ("en", True), 9000: ("cy", True), 9001: ("cy", True), 9002: ("cy", True), 9003: ("en", True)}


def test_quality_on_the_held_out_fold(spark):
    draw = random.Random(1)
    data = [(i, sentence(draw, 40) if i % 3 else "buy!! " * draw.randint(20, 60)) for i in range(400)] + [(999, None)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(5, None)], "doc_id long, quality int")
    got = score_quality(spark.createDataFrame(data, "doc_id long, text string"), labels).collect()
    assert len(got) == len(data) and all(0 <= r.score <= 1 for r in got)
    held = [r for r in got if r.held_out and r.doc_id < 400]
    assert held and all(r.predicted == int(r.doc_id % 3 > 0) for r in held)


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    for result in (drop_repeated_spans(none), drop_repeated_words(none), simhash_components(none), score_documents(none),
                   link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")),
                   score_quality(none, spark.createDataFrame([], "doc_id long, quality int"))):
        assert result.count() == 0


def test_benchmark_scores_do_not_depend_on_the_parts_of_the_index(spark):
    draw = random.Random(9)
    items = [(i, sentence(draw, 24)) for i in range(60)]
    texts = [(i, f"{sentence(draw, 15)} {t} {sentence(draw, 15)}") for i, t in items[::3]] + [(900 + i, sentence(draw, 60)) for i in range(20)]
    docs, items_table = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    words = {i: t.lower().split() for i, t in items}
    held = Counter(w for t in words.values() for w in set(t))

    def weights(i):
        n = Counter(words[i])
        return {w: math.log1p((len(items) - held[w] + 0.5) / (held[w] + 0.5)) * k * 2.2 / (k + 1.2) for w, k in n.items()}

    got = [{(r.doc_id, r.item_id): round(r.score, 5) for r in benchmark_hits(docs, items_table, shard=shard).collect()} for shard in (2048, 7)]
    assert got[0] == got[1] and set(got[0]) == {(i, i) for i, _ in items[::3]}
    near = {(d, i): round(benchmark, 4) for d, t in texts for i in words
            if (benchmark := sum(v for w, v in weights(i).items() if w in t.lower().split()) / sum(weights(i).values())) >= 0.6 and items[i][1] in t}
    assert set(near) == set(got[0]) and all(abs(near[k] - got[0][k]) < 1e-3 for k in near)


def test_a_passage_in_every_document_is_cut_from_all_but_the_first(spark):
    draw = random.Random(6)
    common = "this made up line stands in each and every one of these short texts, again and again. "
    data = [(i, common * 3 + sentence(draw, 30)) for i in range(300)]
    left = {r.doc_id: r for r in drop_repeated_spans(spark.createDataFrame(data, "doc_id long, text string").repartition(7)).collect()}
    assert left[0].n_removed == 0 and all(r.n_removed >= 3 * len(common) for i, r in left.items() if i)
