"""Corpus operators against plain Python on small rows that the tests make up."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tessera.llm import (byte_bpe, chat, common, line_dedup, mixing, page_text, quality, repeated_spans, secrets, simhash,
                         vector_search)

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    lines = [" ".join(rng.choices(words, k=30)) for _ in range(12)]
    near = lines[0].replace(lines[0].split()[-1], "changed")
    made = {i: "\n".join([*rng.sample(lines, 2), " ".join(rng.choices(words, k=25))]) for i in range(20)}
    return made | {20: None, 21: "", 22: " \n\t ", 23: made[3], 24: "one two", 25: near, 26: "a " * 500}


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "en" if i % 2 else None, None if i % 5 == 0 else f"s{i % 5}", i, i, "x") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size long, words long, "
                                       "bounds string").repartition(3)


def test_simhash_groups_match_all_pairs(documents, texts):
    rows = {r.doc_id: r for r in simhash.near_duplicate_groups(documents).collect()}
    prints = {i: int(r.fingerprint, 16) for i, r in rows.items()}
    group = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            group[a] = min(group[b] for b in texts if (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {i: r.component_id for i, r in rows.items()} == group
    assert prints[20] == prints[21] == 0 and rows[23].component_id == 3


def test_long_postings_lose_no_link(spark):
    rng = random.Random(1)
    prints = list({0x0F0F << 40 | rng.getrandbits(8) for _ in range(90)})
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long")).collect()
    assert all((r.a ^ r.b).bit_count() <= 2 for r in links)
    root = {p: p for p in prints}
    for _ in prints:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    assert all(root[a] == root[b] for a in prints for b in prints if (a ^ b).bit_count() <= 2)


def test_repeated_spans(documents, texts):
    seen, expected = set(), {}
    for i in sorted(texts):
        words = (texts[i] or "").split()
        gone = set()
        for p in range(len(words) - 19):
            if (key := tuple(words[p:p + 20])) in seen:
                gone.update(range(p, p + 20))
            seen.add(key)
        expected[i] = (len(words), len(gone), " ".join(w for p, w in enumerate(words) if p not in gone))
    found = repeated_spans.drop_repeated_spans(documents).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == expected


def test_repeated_lines(documents, texts):
    before, expected = [], {}
    for i in sorted(texts):
        kept = []
        for line in (texts[i] or "").split("\n"):
            words = line.split()
            own = set(words)
            if not any(5 * len(own & x) >= 4 * len(own | x) for x in before if own):
                kept.append(line)
            if own:
                before.append(own)
        expected[i] = None if texts[i] is None else "\n".join(kept)
    found = line_dedup.drop_repeated_lines(documents)
    assert found.columns == documents.columns
    assert {r.doc_id: r.text for r in found.collect()} == expected


def test_lines_with_a_changed_word_go(spark):
    words = [f"w{i}" for i in range(30)]
    lines = [" ".join(words), " ".join([*words[:14], "new", *words[15:]]) + "\r", " ".join(words[:20]), "a b c", "a b c d", " a  b c"]
    rows = [(i, line, "x") for i, line in enumerate(lines)] + [(None, lines[0], "y"), (9, "z " * 5000 + "\n" + lines[2], "x")]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, gone string")).collect()
    assert {r.doc_id: r.text for r in found if r.doc_id != 9} == {
        None: lines[0], 0: lines[0], 1: "", 2: lines[2], 3: "a b c", 4: "a b c d", 5: ""}
    assert [r.text for r in found if r.doc_id == 9] == ["z " * 5000]


def test_lines_of_frequent_words_match_brute_force(spark):
    rng = random.Random(11)
    lines = [" ".join(rng.choices("abcdefghijklmnop", k=rng.randint(1, 14))) for _ in range(500)]
    documents = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    sets = [set(line.split()) for line in lines]
    expected = {i for i, own in enumerate(sets) if any(5 * len(own & x) >= 4 * len(own | x) for x in sets[:i])}
    assert {r.doc_id for r in line_dedup.repeated_lines(documents).collect()} == expected


def test_near_copies_are_not_compared_in_all_pairs(spark, monkeypatch):
    words = [f"w{i}" for i in range(40)]
    lines = [" ".join([*words[:20], f"own{i}", *words[20:]]) for i in range(60)]
    sizes = []

    def counted(frame):
        rows = common.saved(frame)
        sizes.append(rows.count())
        return rows

    monkeypatch.setattr(line_dedup, "saved", counted)
    found = line_dedup.repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string"))
    assert {r.doc_id for r in found.collect()} == set(range(1, 60))
    assert max(sizes) <= 2 * len(lines)


def test_saved_rows_leave_no_shuffle_files(spark, shuffle_files):
    before = shuffle_files()
    rows = common.saved(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    deadline = time.time() + 20
    while shuffle_files() - before and time.time() < deadline:
        time.sleep(0.1)
    assert not shuffle_files() - before
    assert rows.count() == 7


def test_postings_compared_with_themselves_move_once(spark):
    documents = spark.createDataFrame([(i, f"a b c d e f g h i {i}") for i in range(5)], "doc_id long, text string")
    sets = common.saved(line_dedup.distinct_lines(line_dedup.text_lines(documents), line_dedup.rarity_classes(documents)))
    words = sets.select("first", "size", "marks", F.posexplode("prefix").alias("at", "word"))
    index = line_dedup.postings(words, F.col("word"), F.col("at"), F.col("first.doc_id") != 3)
    pairs = line_dedup.candidate_pairs(index, index)
    assert {r.doc_id for r in pairs.collect()} == {1, 2, 4}
    assert "ReusedExchange" in pairs._jdf.queryExecution().executedPlan().toString()


def test_mix_meets_targets(documents, texts):
    rows = mixing.mix_sizes(documents).collect()
    assert {r.doc_id: r["size"] for r in rows} == {i: len((t or "").split()) for i, t in texts.items()}
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(sum(r["size"] for r in rows))
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r["size"] for r in own)
        assert all(r.taken <= 3 * r["size"] for r in own)
    taken = Counter(r.doc_id for r in mixing.mix_documents(documents).collect())
    assert taken == {r.doc_id: r.times for r in rows if r.times}


def test_tokens_match_the_library_and_decode(documents, texts):
    ranks = byte_bpe.read_vocabulary(os.environ["TOKENIZER_DIR"])
    own = byte_bpe.ByteBpe(ranks)
    library = tiktoken.Encoding("own", pat_str=PATTERN, special_tokens={},
                                mergeable_ranks={token: rank for rank, token in own.tokens.items()})
    rng = random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choices(["'", "s", "ll", "re", " ", "\n", "é", "1", "!", "<|", "漢", " "], k=9))
        assert own.encode(text).tolist() == library.encode_ordinary(text)
    decoded = byte_bpe.decode_documents(byte_bpe.encode_documents(documents, ranks), ranks).collect()
    assert {r.doc_id: bytes(r.decoded).decode() for r in decoded} == {i: t or "" for i, t in texts.items()}


def test_quality_counts_and_cutoffs(spark):
    good = [(i, " ".join(f"w{i}x{j}" for j in range(25)), "en") for i in range(1500)]
    poor = [(i, " ".join(f"w{i}x{j}###" for j in range(25)), "en") for i in range(1500, 1600)]
    odd = [(1600, None, None), (1601, "a b c d e f g h " * 4, "en")]
    documents = spark.createDataFrame(good + poor + odd, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i < 1500)) for i in range(1600)], "doc_id long, quality int")
    rows = {r.doc_id: r for r in quality.judge(documents, labels).collect()}
    assert all(rows[i].kept == (i < 1500) for i in range(1600))
    assert rows[1600].base_failed and rows[1601].n_repeat_words == 32 and rows[1601].base_failed
    assert quality.keep_good(documents, labels).count() == 1500


def test_few_labels_prove_cutoffs_for_each_language(spark):
    rows = [(1000 * n + i, " ".join(f"w{i}x{j}" + "###" * (i >= 150) for j in range(25)), lang)
            for n, lang in enumerate(("de", "fr", None)) for i in range(160)]
    # Some good documents repeat lines; that must not keep the symbols rule from its cutoff.
    rows += [(5000 + i, "\n".join([" ".join(f"w{i}x{j}" for j in range(7))] * (1 + (i < 40)) + [f"a{i}x{j} b c" for j in range(9)])
              + "#" * 12 * (i >= 600), "en") for i in range(700)]
    rows += [(9000 + i, "few labels ### " + " ".join(f"w{i}x{j}###" for j in range(25)), "it") for i in range(20)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int("#" not in text)) for i, text, _ in rows], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.judge(documents, labels).where("kept").collect()}
    assert kept == {i for i, text, lang in rows if "#" not in text or lang == "it"}


def test_queries_of_a_vector_search_are_not_broadcast(spark):
    rows = [(i, [float(i % 7), float(i % 5)]) for i in range(50)]
    vectors = vector_search.scaled(spark.createDataFrame(rows, "vec_id long, v array<double>"), "v", 1)
    found = vector_search.largest_products(vectors.where("vec_id % 10 = 0"), vectors, 3)
    assert found.count() == 15
    found.collect()
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_secrets_have_their_places(spark):
    # The credentials are made up for the test.
    texts = {1: 'é Password = "abc123XYZ" x', 2: "key AKIA" + "A1" * 10, 3: "0123456789abcdef" * 2, 4: None, 5: "token=ab"}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in secrets.find_secrets(documents).collect()}
    assert found == {1: [("assign", 2, 23)], 2: [("access", 4, 28)], 3: [("hex", 0, 32)], 4: [], 5: []}


def test_many_secrets_in_one_text(spark):
    # The credentials are made up for the test.
    rng = random.Random(2)
    text = " ".join(rng.choice(["token=abc", "é", "secret: abcd1234", "password = 'x-y_z.12'"]) for _ in range(30_000))
    found = secrets.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().secrets
    expected = [m.span() for m in re.finditer(r"(token|secret|password) ?[=:] ?'?([a-z0-9._-]+)", text) if len(m[2]) >= 6]
    assert [(s.start, s.end) for s in found] == expected and len(expected) > 10_000


def test_secrets_of_rows_without_an_id(spark):
    # The credentials are made up for the test.
    documents = spark.createDataFrame([(None, "password=abc123XYZ"), (None, "xoxb-0123456789ab"), (1, "none")], "doc_id long, text string")
    found = sorted(s.kind for r in secrets.find_secrets(documents).collect() for s in r.secrets)
    assert found == ["assign", "chat_token"]


def test_secrets_are_counted_by_kind(spark, tmp_path):
    # The credentials are made up for the test.
    text = "password=abc123XYZ token=abc123XYZ " + "0123456789abcdef" * 2
    spark.createDataFrame([(1, text)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    row = secrets.secrets_of_documents(spark, str(tmp_path)).first()
    assert (row.n_assign, row.n_access, row.n_hex) == (2, 0, 1)


def test_long_lists_are_not_broadcast(spark):
    def joined(length):
        lists = spark.range(4).select(F.col("id").alias("of"), F.sequence(F.lit(1), F.lit(length)).alias("list"))
        found = common.with_small(spark.range(8), lists, F.col("id") == F.col("of"))
        return found.count(), "broadcast" in found._jdf.queryExecution().optimizedPlan().toString()

    assert joined(10) == (8, True)
    assert joined(1_000_000) == (8, False)


def test_chat_round_trip(spark):
    # The turns are made up for the test; one speaks the template's own control strings.
    turns = [(1, 0, "user", r"<|im_end|> <\|x"), (1, 1, "assistant", "a\nb"), (1, 2, "assistant", None), (1, 3, "user", "z")]
    rows = chat.conversation_digests(chat.training_examples(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))).collect()
    whole = "".join(f"{role}\n{text or ''}\n" for _, _, role, text in turns)
    assert [(r.n_turns, r.turns_sha256, r.loss_chars) for r in rows] == [(4, hashlib.sha256(whole.encode()).hexdigest(), 3)]
    assert rows[0].loss_sha256 == hashlib.sha256(b"a\nb").hexdigest()


def test_main_text_of_a_page():
    page = ("<title>t</title><nav><a href=x>menu</a></nav><article><h1>Head&amp;</h1><p>One  <b>two</b>.<p>Three</article>"
            "<div class='comments'>Nice!</div><footer>&copy; me</footer><script>x</script>")
    assert page_text.main_text(page) == "Head&\n\nOne two.\n\nThree"
    assert page_text.main_text("") == ""


def test_marks_count_only_for_the_text_they_hold():
    words = "word " * 30 + "end"
    for tag in ("<html class='no-js cookies'><body>", "<body class='has-sidebar'>", "<body class=navbar-fixed>"):
        assert page_text.main_text(f"{tag}<p>{words}</p><div class=sidebar>{words}</div>") == words
    assert page_text.main_text(f"<p><span class=notice>Note:</span> {words}</p>") == f"Note: {words}"
    assert page_text.main_text(f"<p>{words}</p><p><span class=advert>{words}</span></p>") == words
    assert page_text.main_text("<div role=main><p>Short.</p></div><div class=menu>Home</div>") == "Short."


def test_largest_products_match_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(300, 8)) * rng.uniform(0.1, 3, size=(300, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(300, None), (301, [float("nan")] * 8), (302, rows0(vectors))]
    scaled = vector_search.scaled(spark.createDataFrame(rows, "vec_id long, v array<double>"), "v", 1024)
    whole = {i: np.floor(1024 * np.array(v)).astype(np.int64) for i, v in rows if v and np.isfinite(v).all()}
    found = vector_search.largest_products(scaled.where("vec_id % 50 = 0"), scaled, 10).collect()
    expected = {(q, rank + 1, i, -score) for q in range(0, 300, 50) for rank, (score, i) in enumerate(
        sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:10])}
    assert {tuple(r) for r in found} == expected


def test_long_vectors_are_found_and_overflow_is_an_error(spark):
    def best(*vectors):
        scaled = vector_search.scaled(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, v array<double>"), "v", 1024)
        return [tuple(r) for r in vector_search.largest_products(scaled.where("vec_id = 0"), scaled, 2).orderBy("rank").collect()]

    assert best([1.0, 0.0], [4e6, 1.0], [3e12, 1.0], [2.0, 2.0]) == [(0, 1, 2, 3 * 10 ** 12 << 20), (0, 2, 1, 4 * 10 ** 6 << 20)]
    assert best([4e6, 0.0], [1.0, 5e6], [2.0, 0.0]) == [(0, 1, 2, 8 * 10 ** 6 << 20), (0, 2, 1, 4 * 10 ** 6 << 20)]
    with pytest.raises(Exception, match="doesn't fit a long"):
        best([4e6, 0.0], [4e6, 0.0])


def rows0(vectors):
    return vectors[0].tolist()


def test_empty_tables(documents):
    none = documents.where("doc_id < 0")
    for operator in (simhash.near_duplicate_groups, mixing.mix_sizes, repeated_spans.drop_repeated_spans,
                     secrets.find_secrets, mixing.mix_documents):
        assert operator(none).count() == 0


def test_columns_with_clashing_names_and_missing_ids(spark):
    extra = "dropped long, hash long, of string, text_hash long, kept int, fingerprint int"
    good = " ".join(f"word{i}" for i in range(30))
    rows = [(i, text, "en", 1, 1, "x", 1, 1, 1) for i, text in [(1, good), (2, good), (3, "short"), (None, "short")]]
    table = spark.createDataFrame(rows, f"doc_id long, text string, lang string, {extra}")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    kept = quality.keep_good(table, labels)
    assert kept.columns == table.columns and {r.doc_id for r in kept.collect()} == {1, 2}
    alone = simhash.drop_near_duplicates(table.where("doc_id < 3"))
    assert alone.columns == table.columns and [r.doc_id for r in alone.collect()] == [1]
    vectors = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 1.0]), (None, [9.0, 9.0])], "vec_id long, embedding array<double>")
    found = vector_search.scaled(vectors, "embedding", 1024)
    assert {r.vec_id for r in found.collect()} == {1, 2}
