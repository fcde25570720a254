"""The corpus operators against brute-force versions, on small made-up rows.

All texts, vectors, addresses and personal data here are invented for the
tests; the odd rows hold nulls, blanks, repeats and clashing column names.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken

from cartwise.llm import bpe, embedding_dedup, exact_dedup, langid, mixing, personal_data, repeated_passages, simhash, text_scores, url_filter
from cartwise.llm.common import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, row string, digest string, fingerprint string"
ODD = [(None, None), (None, "same text here"), (1, None), (2, ""), (3, " \t\n "), (4, "same  text\there"), (5, "same text here"),
       (5, "same text here"), (6, "Same text here"), (7, "one"), (8, "x" * 50_000), (9, "é漢🎉 " * 300), (10, "-" * 3000)]


def words(rng: random.Random, n: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "xx", None if (i or 0) % 3 == 0 else f"s{(i or 0) % 3}", "r", "d", "f") for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    return table(spark, ODD)


@pytest.fixture(scope="module")
def empty(spark):
    return table(spark, [])


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(3, 3)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in range(7, 40)}}


def test_exact_copies(spark, odd, empty):
    rows = exact_dedup.group_copies(odd).collect()
    texts = Counter(re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for _, t in ODD)
    assert len(rows) == len(ODD) and sum(r["kept"] for r in rows) == len(texts)
    same = [r for r in rows if r["text_sha256"] == hashlib.sha256(b"same text here").hexdigest()]
    assert [r["keep_id"] for r in same] == [4] * 4 and {r["group_size"] for r in same} == {texts["same text here"]} == {4}
    kept = exact_dedup.drop_copies(odd)
    assert kept.columns == odd.columns and kept.count() == len(texts)
    assert {r["doc_id"] for r in kept.collect()} == {1, 3, 4, 6, 7, 8, 9, 10}
    assert exact_dedup.group_copies(empty).count() == exact_dedup.drop_copies(empty).count() == 0


def test_simhash_groups_match_all_pairs(spark, odd, empty):
    rng = random.Random(3)
    texts = [words(rng, 120) for _ in range(40)]
    texts += [t.rsplit(" ", 1)[0] + " changed" for t in texts[:20]]
    rows = [*ODD, *((100 + k, t) for k, t in enumerate(texts))]
    found = simhash.group_near(table(spark, rows)).collect()
    prints = {i: simhash.fingerprint(t) for i, t in rows if i is not None}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= simhash.MOST_BITS)
    assert {r["doc_id"]: r["component_id"] for r in found if r["doc_id"] is not None} == group
    assert len(found) == len(rows)
    kept = simhash.drop_near(table(spark, rows))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group.values()))
    assert simhash.group_near(empty).count() == simhash.drop_near(empty).count() == 0


def test_simhash_tiles_may_be_split(spark):
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 62, 30)
    prints = np.unique(np.concatenate([base, base ^ (1 << 63 - 20), base ^ 7]))
    frame = spark.createDataFrame([(int(p),) for p in prints], "fingerprint long")
    groups = [{(r["node"], r["root"]) for r in connected_components(simhash.near_links(frame, tile_rows=n)).collect()} for n in (1, 1000)]
    assert groups[0] == groups[1] and len(groups[0]) == len(prints)


def test_mix_meets_targets_and_repeats_itself(spark, odd, empty):
    rng = random.Random(5)
    rows = [(k, words(rng, rng.randint(1, 60))) for k in range(1, 900)]
    docs = table(spark, rows)
    taken = mixing.take_copies(docs).select("row.doc_id", "row.source", "mix.*").toPandas()
    assert (taken["size"] == [len(dict(rows)[i].split()) for i in taken["doc_id"]]).all()
    for _, source in taken.groupby("source", dropna=False):
        assert abs((source["size"] * source["copies"]).sum() - source["target"].iloc[0]) <= 120
    assert taken["copies"].max() <= 2
    again = mixing.take_copies(docs.repartition(5)).select("row.doc_id", "mix.copies").toPandas()
    assert dict(zip(again["doc_id"], again["copies"])) == dict(zip(taken["doc_id"], taken["copies"]))
    assert mixing.mix_documents(odd).columns == odd.columns and mixing.mix_documents(empty).count() == 0


def test_bpe_equals_the_reference_tokenizer_and_decodes(spark, odd, empty):
    codec = bpe.BytePairCodec(bpe.read_ranks())
    whole = tiktoken.Encoding("test", pat_str=bpe.PIECES, mergeable_ranks={t: r for r, t in codec.tokens.items()}, special_tokens={})
    rng = random.Random(7)
    texts = [t for _, t in ODD if t] + ["".join(rng.choices("ab '.\n1é漢 ", k=9000)) for _ in range(30)] + ["a" * 9000, " " * 5000 + "b", "-=" * 4000]
    for text in texts:
        assert codec.encode(text) == whole.encode_ordinary(text)
        assert codec.decode(codec.encode(text)).decode() == text
    digests = Counter(r["decoded_sha256"] for r in bpe.encode_documents(odd).collect())
    assert digests == Counter(hashlib.sha256((t or "").encode()).hexdigest() for _, t in ODD)
    assert bpe.encode_documents(odd).count() == len(ODD) and bpe.encode_documents(empty).count() == 0


def test_filters_keep_columns_of_any_name(spark):
    rng = random.Random(29)
    texts = [words(rng, 30) for _ in range(40)]
    names = "doc_id long, text string, lang string, `_content` string, `_id` long, `_language` string, row string, content string, found string"
    rows = [(k, t, "aa", f"c{k}", -k, "l", "r", "k", "f") for k, t in enumerate(texts + texts[:3])]
    docs = spark.createDataFrame(rows, names)
    assert sorted(map(tuple, simhash.drop_near(docs).collect())) == rows[:40]
    kept = langid.keep_known_languages(docs)
    assert kept.columns == docs.columns and set(map(tuple, kept.collect())) <= set(rows) and kept.count() > 30


def test_long_runs_of_zeros_are_no_error():
    spans = personal_data.find_spans("0" * 5000 + "1.0.0.1 and 0.0.0.0", personal_data._anchors())
    assert [s for s in spans if s[0] == "ip"] == [("ip", 0, 5007), ("ip", 5012, 5019)]


def test_language_models_on_held_out_texts(spark, odd, empty):
    rng = random.Random(9)
    letters = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "жзийклмн"}
    rows = [(k, words(rng, 30, letters[lang]), lang) for k, lang in enumerate(list(letters) * 60)]
    found = langid.fit_identifier(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    tests = [(words(rng, 20, letters[lang]), lang) for lang in list(letters) * 20]
    predicted = found.predict([t for t, _ in tests])
    assert (predicted["lang_pred"] == [lang for _, lang in tests]).mean() > 0.95
    assert not predicted["rejected"].any() and predicted["score"].between(0, 1).all()
    strange = found.predict([None, "", "123 ...", words(rng, 60, "αβγδεζ")])
    assert list(strange["lang_pred"][:3]) == ["und"] * 3 and strange["rejected"].all()
    assert langid.keep_known_languages(odd).columns == odd.columns and langid.keep_known_languages(empty).count() == 0


def test_personal_data_spans(spark, odd, empty):
    text = "Write a.b+c@mail.example.com or x@y, 10.0.0.255, 300.1.1.1, 4111 1111-1111 1111, 4111111111111112, +1 (555) 010-9999. token = \"ab12cd34ef\""
    found = [(k, text[a:b]) for k, a, b in personal_data.find_spans(text, personal_data._anchors())]
    assert found == [("email", "a.b+c@mail.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111-1111 1111"),
                     ("phone", "+1 (555) 010-9999"), ("account", "ab12cd34ef")]
    rng = random.Random(11)
    for _ in range(400):  # the parsers find what plain scans of the whole text find
        text = "".join(rng.choices("a1.@-+ 29%(", k=60))
        spans = personal_data.find_spans(text, personal_data._anchors())
        assert [s[1:] for s in spans if s[0] == "email"] == [m.span() for m in personal_data.EMAIL.finditer(text)]
        addresses = [m.span() for m in personal_data.IP.finditer(text) if all(int(p) < 256 for p in m[0].split("."))]
        assert [s[1:] for s in spans if s[0] == "ip"] == addresses
    assert personal_data.find_personal_data(odd).count() == len(ODD) and personal_data.find_personal_data(empty).count() == 0


def test_shared_passages(spark, odd, empty):
    rng = random.Random(13)
    passage = words(rng, 60)
    rows = [(k, f"{words(rng, 40 + k)} {passage if k < 12 else ''} {words(rng, 80)}") for k in range(20, 40)]
    rows = [(i, t.replace("  ", f" {passage} ") if i < 30 else t) for i, t in rows]
    found = {r["doc_id"]: r for r in repeated_passages.find_passages(table(spark, [*ODD, *rows])).collect()}
    assert set(found) == set(range(20, 30))
    for i, r in found.items():
        assert " ".join(dict(rows)[i].split()[r["start_word"] : r["end_word"]]) == passage
    assert repeated_passages.find_passages(empty).count() == 0


def test_shared_passages_repeated_in_one_document(spark):
    rng = random.Random(14)
    passage, line = words(rng, 60), words(rng, 30)
    copies = " ".join(f"{words(rng, 40)} {passage}" for _ in range(9))
    # Documents 3 and 4 share 55 words around a line that each of them has before.
    tail = f"{words(rng, 12)} {line} {words(rng, 13)}"
    texts = {1: copies, 2: f"{words(rng, 45)} {passage}", 3: f"{line} {words(rng, 70)} {tail}", 4: f"{words(rng, 9)} {line} {words(rng, 50)} {tail}",
             5: f"{line} " * 9}
    for partitions in (1, 16):
        docs = table(spark, list(texts.items())).repartition(partitions)
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        passages = repeated_passages.find_passages(docs)
        assert "Coalesce 1" not in passages._jdf.queryExecution().toString()  # one task would read all matches
        found = {(r["doc_id"], r["start_word"], r["end_word"]) for r in passages.collect()}
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        assert found == {*((1, 100 * k + 40, 100 * k + 100) for k in range(9)), (2, 45, 105), (3, 100, 155), (4, 89, 144)}


def test_url_rules_and_models(spark):
    rng = random.Random(15)
    urls = [f"https://{words(rng, 1)}.com/a" for _ in range(60)] + [f"https://{words(rng, 1, 'qwxz')}.net/es/1" for _ in range(60)]
    urls += ["http://good.abcd.org/x", "http://qwxz.zqxw.org/x", None, "", "no scheme", "HTTP://WWW.Example.COM/en/1?q#z", "http://m.example.com/en/", "http://com"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r["page_id"]: r for r in url_filter.judge_urls(pages).collect()}
    assert [found[k]["verdict"] for k in range(120, 128)] == ["allow", "block", "allow", "allow", "allow", "allow", "block", found[127]["verdict"]]
    assert (found[125]["host"], found[125]["path"], found[125]["rule"]) == ("www.example.com", "/en/1", "www.example.com/en/")
    assert found[122]["host"] == found[124]["path"] == "" and found[127]["rule"] is None
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_text_scores_against_counts(spark, odd, empty):
    rng = random.Random(17)
    rows = [*ODD, *((k, words(rng, 50, "abc")) for k in range(20, 120))]
    docs = table(spark, rows)
    training = docs.where("doc_id >= 60")
    counts = Counter(w for i, t in rows if i and i >= 60 for w in [*t.lower().split(), None])
    scale = sum(counts.values()) + 0.5 * (len(counts) + 1)
    found = text_scores.score_texts(docs, training).collect()
    assert len(found) == len(rows)
    texts = dict(rows)
    for r in found:
        if r["doc_id"] is not None and r["doc_id"] != 5:
            tokens = [*text_scores.words_of(texts[r["doc_id"]]), None]
            tokens = [t if t is None else t.decode() for t in tokens]
            assert r["n_tokens"] == len(tokens) and r["n_known"] == sum(t in counts for t in tokens)
            assert r["base_score"] == pytest.approx(sum(np.log10((counts[t] + 0.5) / scale) for t in tokens))
            assert np.isfinite(r["score"]) and r["score"] <= 0
    assert text_scores.score_texts(odd, empty).count() == len(ODD) and text_scores.score_texts(empty, docs).count() == 0


def whole_tree(texts: list[bytes]) -> text_scores.ContextTree:
    grams, n = np.unique(text_scores.byte_grams(texts), return_counts=True)
    levels = []
    for depth in range(text_scores.DEPTH + 1):
        level = Counter()
        for g, k in zip(grams.tolist(), n.tolist()):
            level[(g >> 8 * (text_scores.DEPTH - depth + 1)) << 8 | g & 255] += k
        levels.append((np.array(list(level), np.uint64), np.array(list(level.values()))))
    return text_scores.ContextTree(levels[::-1])


def test_context_tree_is_a_distribution():
    texts = [b"abracadabra\n", b"abacus\n"]
    tree = whole_tree(texts)
    for context in {g >> 8 for g in text_scores.byte_grams(texts).tolist()} | {0}:
        chances = tree.log10_chance(np.array([context << 8 | byte for byte in range(256)], np.uint64))
        assert (10**chances).sum() == pytest.approx(1)


def test_scores_do_not_depend_on_neighbouring_rows(spark):
    rng = random.Random(23)
    rows = [(k, words(rng, 40, "abcdeé ")) for k in range(90)] + [(90, None), (91, "unseen ZZZ"), (92, "unseen ZZZ")]
    docs = table(spark, rows).repartition(3)
    data = {i: b" ".join(text_scores.words_of(t)) + b"\n" for i, t in rows}
    tree = whole_tree([data[i] for i in range(60)])
    found = text_scores.score_texts(docs, docs.where("doc_id < 60")).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r["score"] == pytest.approx(tree.log10_chance(text_scores.byte_grams([data[r["doc_id"]]])).sum())


def test_rare_contexts_count_wherever_they_are_looked_up(spark, monkeypatch):
    monkeypatch.setattr(text_scores, "GRAM_SHARE", 200)
    monkeypatch.setattr(text_scores, "RUN_ROWS", 50)
    rng = random.Random(29)
    rows = [(k, words(rng, 40, "abcdeé ")) for k in range(90)] + [(90, None), (91, "unseen ZZZ")]
    data = {i: b" ".join(text_scores.words_of(t)) + b"\n" for i, t in rows}
    tree = whole_tree([data[i] for i in range(60)])
    docs = table(spark, rows)
    for r in text_scores.score_texts(docs, docs.where("doc_id < 60")).collect():
        assert r["score"] == pytest.approx(tree.log10_chance(text_scores.byte_grams([data[r["doc_id"]]])).sum())


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(19)
    base = rng.normal(size=(40, 24))
    vectors = np.concatenate([base, base[:10] + 0.05 * rng.normal(size=(10, 24)), base[:5], 3 * base[5:6]]).astype(np.float32)
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    rows += [(900, None), (901, []), (902, [0.0] * 24), (903, [float("nan")] * 24), (904, [None] * 24), (905, [1.0, 2.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= embedding_dedup.LEAST_COSINE
    for tile_rows in (1, 4096):
        found = {r["vec_id"]: r for r in embedding_dedup.group_vectors(frame, tile_rows=tile_rows).collect()}
        assert [found[k]["n_links"] for k in range(len(vectors))] == (near.sum(1) - 1).tolist()
        assert [found[k]["component_id"] for k in range(40)] == list(range(40))
        assert all(found[k]["n_links"] == 0 and found[k]["kept"] for k in range(900, 906))
    assert embedding_dedup.group_vectors(frame.limit(0)).count() == 0


@pytest.mark.skipif(not os.environ.get("TEST_DATA_DIR"), reason="TEST_DATA_DIR is not set")
def test_pipeline_on_odd_tables(spark, odd_dir):
    import corpus_pipeline

    assert set(corpus_pipeline.run(spark, odd_dir).columns) == {"doc_id", "token_ids", "decoded_sha256"}
