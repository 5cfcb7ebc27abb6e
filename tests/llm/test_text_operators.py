"""Operators on texts, against plain Python over small rows (all texts are made up for the tests)."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from emporia.llm import (bpe_sql, exact_dedup, jaccard_join, language_id, lm_score, packing, spot_signatures,
                         substring_dedup, token_files)
from emporia.llm.pretokens import PATTERN, split
from emporia.session import new_run_dir

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, digest string, keep_id int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
JSON_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def made_up_texts() -> list[tuple[int, str | None]]:
    """Random prose with copies, edited copies, shared passages, runs of one word, odd characters and nothing at all."""
    rng = random.Random(3)
    words = ["the", "of", "and", "a", *("".join(rng.choices("abdeilnorst", k=rng.randint(3, 8))) for _ in range(400))]
    prose = [rng.choices(words, k=rng.choice((3, 5, 30, 120, 300))) for _ in range(60)]
    passage = rng.choices(words, k=25)
    for text in prose[::4]:
        text[len(text) // 2:len(text) // 2] = passage
    for text in prose[20:40]:
        edited = list(text)
        for _ in range(rng.randint(0, 4)):
            edited[rng.randrange(len(edited))] = "edited"
        prose.append(edited)
    texts = [" ".join(t) for t in prose] + [" ".join(prose[0]).upper(), " ".join(prose[1])] * 2
    texts += ["", None, " \n ", "one", "one", "a b c d", "junk " * 40, "junk " * 30, "ab cd " * 30, "é ü 🙂 don't 'll", "x" * 900,
              " ".join(prose[2] * 60)]
    order = list(range(len(texts)))
    rng.shuffle(order)
    return list(zip(order, texts))


@pytest.fixture(scope="module")
def texts():
    return dict(made_up_texts())


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None, None, None if t is None else len(t), "clash", 0) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def by_id(df):
    rows = {r["doc_id"]: r for r in df.collect()}
    return rows


def test_exact_copies(docs, texts):
    for share in (0.001, 0.015):  # at 0.015 the larger groups count as frequent
        got = by_id(exact_dedup.copy_groups(docs, share))
        assert len(got) == len(texts)
        for i, t in texts.items():
            same = [j for j, u in texts.items() if (u or "") == (t or "")]
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(same), len(same), i == max(same))
            assert got[i].text_sha256 == hashlib.sha256((t or "").encode()).hexdigest()
    kept = exact_dedup.without_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len({t or "" for t in texts.values()})


def test_near_duplicates_equal_a_comparison_of_all_pairs(docs, texts):
    sets = {}
    for i, t in texts.items():
        w = WORD.findall((t or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    component = {i: i for i in sets}
    for i, a in sets.items():
        for j, b in sets.items():
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and component[i] != component[j]:
                old, new = sorted((component[i], component[j]), reverse=True)
                component = {k: new if v == old else v for k, v in component.items()}
    got = by_id(jaccard_join.near_duplicates(docs))
    assert {i: (r.component_id, r.n_shingles) for i, r in got.items()} == {i: (component[i], len(sets[i])) for i in sets}
    assert len(set(component.values())) < len(sets) - 10


def test_large_groups_are_searched_in_blocks(spark, docs, texts, monkeypatch):
    whole = by_id(jaccard_join.near_duplicates(docs))
    monkeypatch.setattr(jaccard_join, "GROUP_TEXTS", 3)
    assert by_id(jaccard_join.near_duplicates(docs)) == whole


def test_repeated_passages_equal_a_search_of_all_earlier_texts(docs, texts):
    first, got = {}, by_id(substring_dedup.remove_repeats(docs))
    for i in sorted(texts):
        w = WORD.findall(texts[i] or "")
        gone = [False] * len(w)
        for k in range(len(w) - 12):
            if first.setdefault(tuple(w[k:k + 13]), i) < i:
                gone[k:k + 13] = [True] * 13
        kept = " ".join(x for x, g in zip(w, gone) if not g)
        assert (got[i].n_words, got[i].n_removed, got[i].kept_sha256) == (
            len(w), sum(gone), hashlib.sha256(kept.encode()).hexdigest()), texts[i]
        if any(gone):
            assert WORD.findall(got[i].kept_text) == kept.split()
    cut = by_id(substring_dedup.without_repeats(docs))
    assert all(cut[i].text == t for i, t in texts.items() if not got[i].n_removed)


def test_token_files_round_trip(spark, docs, texts):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(JSON_BPE)
    tokenizer.encode_special_tokens = True
    path = f"{new_run_dir(spark, 'made-up', 'token-files')}/files"
    token_files.write_token_files(docs, path, JSON_BPE, end_id=2)
    got, start = by_id(token_files.read_token_files(spark, path)), 0
    for i in sorted(texts):
        ids = tokenizer.encode(texts[i] or "", add_special_tokens=False).ids + [2]
        assert (got[i].start, got[i].n_tokens) == (start, len(ids))
        assert bytes(got[i].ids) == b"".join(x.to_bytes(4, "little") for x in ids)
        start += len(ids)


def test_packing_places_every_id_once_and_pads_nothing(docs, texts):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(JSON_BPE)
    pieces = packing.pack_documents(docs, JSON_BPE, end_id=0, window=64).collect()
    sequences = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences[p.sequence_id]
        sequences[p.sequence_id] += p.length
    assert all(n <= 64 and n & (n - 1) == 0 for n in sequences.values())
    for i, t in texts.items():
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [0]
        assert b"".join(bytes(p.ids) for p in own) == b"".join(x.to_bytes(4, "little") for x in ids)
        assert [p.start for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]


def test_the_fullest_choice_of_lengths():
    assert packing.fullest({700: 3, 300: 2, 24: 1}, 1024) == {700: 1, 300: 1, 24: 1}
    assert packing.fullest({600: 5}, 1024) == {600: 1} and packing.fullest({}, 10) == {}


def test_byte_pairs_equal_the_library_and_decode_back(docs, texts):
    import base64

    import tiktoken
    with open(RANKS, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = by_id(bpe_sql.decode_documents(bpe_sql.encode_documents(docs, RANKS), RANKS))
    assert by_id(bpe_sql.encode_and_decode(docs, RANKS)) == got
    for i, t in texts.items():
        ids = library.encode_ordinary(t or "")
        assert bytes(got[i].ids) == b"".join(x.to_bytes(4, "little") for x in ids) and bytes(got[i].decoded) == (t or "").encode()


def test_pre_tokens_equal_the_split_pattern():
    import regex
    rng, pattern = random.Random(1), regex.compile(PATTERN)
    parts = ["'s", "'", "ll", "re", "t", " ", "  ", "\n", "a", "é", "1", "²", "!", "　", "\xa0", "中", "🙂", "\x1c", "\x85"]
    for _ in range(500):
        some = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3)]
        pieces, ends = split(some)
        assert pieces.to_pylist() == [p for t in some for p in pattern.findall(t)]
        assert ends.tolist() == [sum(len(pattern.findall(t)) for t in some[:k + 1]) for k in range(3)]


def test_scores_follow_the_backoff_rule(spark):
    rows = spark.createDataFrame([(1, "a b a b"), (2, "a b c"), (3, None), (4, "")], "doc_id bigint, text string")
    got = by_id(lm_score.score_documents(rows))
    # Counts: start 2, a 3 (a starts a pair 3 times), b 3 (twice), c 1; 7 words. "b a" stands in one document only.
    expected = math.log(1 / 2) + 2 * math.log(1 / 3) + math.log(0.4 * 3 / 7)
    assert got[1].log_score == pytest.approx(expected) and got[1].n_words == 4
    assert got[2].log_score == pytest.approx(math.log(1 / 2) + math.log(2 / 3) + math.log(0.4 * 1 / 7))
    assert (got[3].n_words, got[3].log_score, got[3].mean_log_score) == (0, 0.0, None) and len(got) == 4


def test_rare_words_are_told_apart(spark):
    # Made-up texts: 5,000 words that two documents share, and 300 words that stand in one document only.
    common = " ".join(f"w{i}" for i in range(5000))
    rows = [(1, common), (2, common), (3, " ".join(f"own{i}" for i in range(300)))]
    got = by_id(lm_score.score_documents(spark.createDataFrame(rows, "doc_id bigint, text string")))
    assert got[1].log_score == pytest.approx(math.log(1 / 3) + 4999 * math.log(1 / 2))
    assert got[3].mean_log_score == pytest.approx(math.log(0.4 / 10_300))


def test_scores_do_not_depend_on_slices(spark, docs, texts, monkeypatch):
    words = {i: [w.lower() for w in WORD.findall(t or "")] for i, t in texts.items()}
    pairs = {i: Counter(zip([None, *w], w)) for i, w in words.items()}
    known, single = sum(pairs.values(), Counter()), Counter(w for ws in words.values() for w in ws)
    before = Counter()
    for (first, _), n in known.items():
        before[first] += n
    monkeypatch.setattr(lm_score, "BATCH_BYTES", 5000)
    got = by_id(lm_score.score_documents(docs))
    assert got.keys() == texts.keys()
    for i, own in pairs.items():
        expected = sum(n * math.log((known[p] - n) / before[p[0]] if known[p] > n else 0.4 * single[p[1]] / single.total())
                       for p, n in own.items())
        assert got[i].n_words == len(words[i]) and got[i].log_score == pytest.approx(expected)


def test_languages_of_held_out_texts(spark):
    base = f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet"
    docs = spark.read.parquet(base)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_id.fit_languages(docs.where(~held_out))
    found = docs.where(held_out).join(language_id.identify_languages(docs, model), "doc_id")
    assert found.where("lang = lang_pred").count() / found.count() > 0.95
    odd = spark.createDataFrame([(1, None), (2, "12 !?"), (3, "")], "doc_id bigint, text string")
    assert {(r.lang_pred, r.score) for r in language_id.identify_languages(odd, model).collect()} == {("und", 0.0)}
    assert language_id.fit_languages(docs.where("false")) is None


def test_languages_are_learned_behind_a_common_header(spark):
    header = "0123 notice " * 200  # made-up texts that all open with the same 2,400 characters
    bodies = {"xx": "lorem dolor amet ", "yy": "wug blicket dax "}
    rows = [(i, header + bodies[lang] * 400, lang) for i, lang in enumerate(["xx", "yy"] * 20)]
    model = language_id.fit_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    assert language_id.predict(model, [b * 5 for b in bodies.values()])[0] == list(bodies)


def test_texts_in_languages_never_learned_are_dropped(spark):
    # Made-up languages, each of 200 words from its own syllables; only the first two are ever labelled.
    chance, syllables = random.Random(5), {"xx": "ka lo mi ten sur", "yy": "bri oth wen dax ul", None: "zhu qip vyj gnoc fee"}
    words = {lang: ["".join(chance.choices(own.split(), k=chance.randint(1, 3))) for _ in range(200)] for lang, own in syllables.items()}
    rows = [(i, " ".join(chance.choices(words[lang], k=n)), lang)
            for i, (lang, n) in enumerate((lang, n) for lang in words for n in (1, 5, *[80] * 40, 300))]
    rows += [(1000, "123 !?", "xx"), (1001, None, "yy")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    kept = language_id.in_known_language(docs, language_id.fit_languages(docs)).collect()
    expected = {i for i, text, lang in rows if i < 1000 and (lang or len(text) < 100)}
    assert {r.doc_id for r in kept} == expected


def test_fingerprints(spark, docs, texts):
    sign = spot_signatures.signatures
    got = by_id(docs.select("doc_id", sign(F.col("text")).alias("own"), spot_signatures.likeness(
        sign(F.col("text")), sign(F.concat(F.upper("text"), F.lit(" !")))).alias("same")))
    assert all(r.same == 1.0 for i, r in got.items() if texts[i] and "é" not in texts[i])
    assert [r.own for i, r in got.items() if not (texts[i] or "").strip()] == [[], [], []]
    row = spark.range(1).select(sign(F.lit("The cat of the old house and a dog")).alias("s")).first()
    assert len(row.s) == 3  # the + cat, old; of + old, house; the + old, house; behind "and" and "a" only dog is left


def test_fingerprints_of_lists_keep_their_unchanged_part(spark):
    sign = spot_signatures.signatures
    items = [f"part{i}" for i in range(60)]  # a made-up list without common words
    prose = "the cat of the old house and a dog in the garden"
    edited = " ".join([*items[:40], prose])
    one_spot = " ".join([*items[:5], "the", *items[5:]])
    for own, other in ((" ".join(items), edited), (one_spot, " ".join([one_spot[:300], prose]))):
        row = spark.range(1).select(spot_signatures.likeness(sign(F.lit(own)), sign(F.lit(other))).alias("near")).first()
        assert 0.45 < row.near < 0.75


@pytest.mark.parametrize("least", [0.3, 0.55, 1.0])
def test_similar_pairs_equal_a_comparison_of_all(spark, docs, least):
    sets = docs.select("doc_id", spot_signatures.signatures(F.col("text")).alias("signatures")).union(
        spark.range(1).selectExpr("1000L", "sequence(1, 11)").union(spark.range(1).selectExpr("1001L", "sequence(1, 20)"))).cache()
    known = {r.doc_id: set(r.signatures) for r in sets.collect() if r.signatures}
    expected = {frozenset((a, b)): len(known[a] & known[b]) / len(known[a] | known[b]) for a in known for b in known if a < b}
    got = spot_signatures.similar_pairs(sets, least).collect()
    assert len(got) > 3 and {frozenset((r.shorter_id, r.longer_id)): r.likeness for r in got} == {
        p: v for p, v in expected.items() if v >= least} and len(got) == len({(r.shorter_id, r.longer_id) for r in got})


@pytest.mark.parametrize("run", [
    exact_dedup.copy_groups, exact_dedup.without_copies, jaccard_join.near_duplicates, jaccard_join.one_of_each,
    substring_dedup.remove_repeats, substring_dedup.without_repeats, lm_score.score_documents,
    lambda d: packing.pack_documents(d, JSON_BPE, 0), lambda d: bpe_sql.encode_documents(d, RANKS)])
def test_empty_tables_give_empty_results(docs, run):
    assert run(docs.where("false")).count() == 0


def test_checksums_are_of_32_bit_ids(spark):
    ids = b"\x01\x00\x00\x00"
    assert spark.range(1).select(F.crc32(F.lit(ids))).first()[0] == zlib.crc32(ids)
