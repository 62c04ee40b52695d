"""Operators that compare documents with each other, and the pipeline made of them."""

from __future__ import annotations

import hashlib
import os
import random
from datetime import datetime
from itertools import combinations

import corpus_pipeline
from pyspark.sql import functions as F

from tidemark.llm.decontamination import benchmark_leaks
from tidemark.llm.mixing import deal_quotas, mix_sources, mixed_texts
from tidemark.llm.near_duplicates import near_duplicates
from tidemark.llm.repeated_passages import remove_repeated_passages
from tidemark.llm.url_filter import judge_captures

TEXT = "doc_id long, text string"


def shingles(text: str, k: int) -> set[tuple[str, ...]]:
    words = (text or "").lower().split()
    return {tuple(words[i : i + k]) for i in range(max(len(words) - k + 1, 1))} if words else set()


def components(rows: list[tuple[int, str]], k: int) -> dict[int, int]:
    sets, parent = {i: shingles(t, k) for i, t in rows}, {i: i for i, _ in rows}

    def root(x):
        return x if parent[x] == x else root(parent[x])

    for a, b in combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {i: root(i) for i in parent}


def near_copies() -> list[tuple[int, str]]:
    """Copies, near copies around the threshold, chains of edits, short and empty texts."""
    pick, rows = random.Random(8), []
    for group in range(6):
        words = [f"g{group}w{pick.randrange(500)}" for _ in range(pick.choice([5, 60, 150]))]
        for _ in range(25):
            edited = list(words)
            for _ in range(pick.randrange(6)):
                edited[pick.randrange(len(edited))] = f"e{pick.randrange(10**6)}"
            rows.append(" ".join(edited))
            if pick.random() < 0.3:
                words = edited
    rows += ["one two", "one two", "One  TWO", "one two three", "", "   ", None, None]
    pick.shuffle(rows)
    return list(enumerate(rows))


def test_near_duplicates_match_all_pairs(spark):
    rows = near_copies()
    for k in (4, 5):
        found = near_duplicates(spark.createDataFrame(rows, TEXT), shingle_words=k).collect()
        assert {r["doc_id"]: r["component_id"] for r in found} == components(rows, k)
        assert all(r["n_shingles"] == len(shingles(dict(rows)[r["doc_id"]], k)) for r in found)
        assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_near_duplicates_of_odd_rows(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, None)]
    found = near_duplicates(spark.createDataFrame(rows, TEXT).withColumn("id", F.lit(1))).collect()
    assert len(found) == 4 and {r["component_id"] for r in found if r["doc_id"] == 1} == {1}
    assert near_duplicates(spark.createDataFrame([], TEXT)).count() == 0


def test_near_duplicates_of_an_id_with_two_texts(spark):
    """Each text keeps its own group, whatever other text shares its id."""
    one, two, three = (" ".join(f"{name}{i}" for i in range(40)) for name in ("a", "b", "c"))
    rows = [(1, one), (1, two), (5, two + " more"), (0, three + " more"), (3, three), (3, one + " more")]
    found = near_duplicates(spark.createDataFrame(rows, TEXT).withColumn("hash", F.xxhash64("text"))).collect()
    hashes = dict(zip([1, 2, 5, 0, 3, 4], [r[0] for r in spark.createDataFrame(rows, TEXT).select(F.xxhash64("text")).collect()]))
    verdict = {r["text_hash"]: (r["component_id"], r["kept"]) for r in found}
    assert {n: verdict[h] for n, h in hashes.items()} == {
        1: (1, True), 2: (1, True), 5: (1, False), 0: (0, True), 3: (0, False), 4: (1, False)
    }
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, spark.createDataFrame([*rows, rows[0]], TEXT), "").collect()
    assert sorted(tuple(r) for r in kept) == sorted([rows[0], rows[1], rows[3]])


def plain_removal(rows):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(data[i : i + 100])
        kept = bytes(c for c, g in zip(data, gone) if not g)
        out[doc_id] = (len(data), sum(gone), bytes(gone).replace(b"\0", b" ").split().__len__(), hashlib.sha256(kept).hexdigest())
    return out


def test_repeated_passages_match_a_plain_search(spark):
    pick = random.Random(3)
    text = "".join(pick.choice("abcd é") for _ in range(500))
    rows = [
        (1, text), (2, text[50:250] + "x" + text[251:]), (3, "a" * 400), (4, "ab" * 250), (5, None), (6, "short"),
        (7, text[:99]), (8, text[:100]), (9, "zz" + text[100:210] + text[:150] + "q" + text[100:210]), (10, text),
    ]
    rows += [(20 + i, text[i * 7 : i * 7 + 130] + str(i) * 5 + text[i * 9 : i * 9 + 140]) for i in range(30)]
    found = remove_repeated_passages(spark.createDataFrame(rows, TEXT).withColumn("id", F.lit("x"))).collect()
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], hashlib.sha256(r["kept"]).hexdigest()) for r in found}
    assert got == plain_removal([(i, t or "") for i, t in rows])
    assert remove_repeated_passages(spark.createDataFrame([], TEXT)).count() == 0


def test_leaks_are_found_exact_and_edited(spark):
    pick = random.Random(6)
    words = ["".join(pick.choices("abcdefghij", k=pick.randrange(2, 9))) for _ in range(800)]
    items = [(i, " ".join(pick.choices(words, k=pick.randrange(20, 60)))) for i in range(60)]
    docs, clean = [], [(1000 + i, " ".join(pick.choices(words, k=300))) for i in range(60)]
    for i, text in items:
        parts = text.split()
        for _ in range(len(parts) // 20 if i % 2 else 0):
            parts[pick.randrange(len(parts))] = "zzz"
        docs.append((i, " ".join([*pick.choices(words, k=pick.randrange(50)), *parts, *pick.choices(words, k=40)]).upper()))
    found = benchmark_leaks(
        spark.createDataFrame([*docs, *clean, (5000, None), (None, "")], TEXT),
        spark.createDataFrame([*items, (900, None), (None, "too short")], "item_id long, text string"),
    ).collect()
    assert all(r["doc_id"] == r["item_id"] for r in found)
    assert {r["doc_id"] for r in found if r["doc_id"] % 2 == 0} == set(range(0, 60, 2))
    assert len(found) >= 0.95 * len(items)
    assert benchmark_leaks(spark.createDataFrame(docs, TEXT), spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_leaks_are_found_with_words_put_in_and_left_out(spark):
    pick = random.Random(7)
    words = ["".join(pick.choices("abcdefghij", k=5)) for _ in range(800)]
    items, docs, edits = [], [], {}
    for i in range(40):
        text, around = pick.sample(words, 40), pick.choices(words, k=60)
        edited = text[:20] + ["other"] * 5 + text[20:] if i % 2 else text[:18] + text[23:]
        items.append((i, " ".join(text)))
        docs.append((i, " ".join(around[:30] + edited + around[30:])))
        edits[i] = 30
    found = benchmark_leaks(spark.createDataFrame(docs, TEXT), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r["doc_id"]: r["edits"] for r in found if r["doc_id"] == r["item_id"]} == edits
    assert {r["first_word"] for r in found} == {30}


def test_leaks_are_found_up_to_the_allowed_edits(spark):
    pick = random.Random(9)
    words = ["".join(pick.choices("abcdefghij", k=5)) for _ in range(2000)]
    items = [(i, pick.choices(words, k=pick.randrange(15, 60))) for i in range(300)]
    docs = []
    for i, text in items:
        changed = pick.sample(range(len(text)), len(text) // 5)
        edited = ["other" if at in changed else word for at, word in enumerate(text)]
        docs.append((i, " ".join(pick.choices(words, k=pick.randrange(9)) + edited)))
    benchmark = spark.createDataFrame([(i, " ".join(text)) for i, text in items], "item_id long, text string")
    found = benchmark_leaks(spark.createDataFrame(docs, TEXT), benchmark).where("doc_id = item_id").count()
    assert found >= 0.98 * len(items)


def test_short_and_long_items_are_held_to_the_whole_item(spark):
    pick = random.Random(10)
    words = ["".join(pick.choices("abcdefghij", k=5)) for _ in range(3000)]
    long, around = pick.choices(words, k=400), pick.choices(words, k=60)
    spoilt = [w if i % 100 > 15 else "other" for i, w in enumerate(long)]
    items = [(1, "Who wrote War and Peace?"), (2, "capital of France"), (3, "yes"), (4, " ".join(long)), (5, "a a " * 40)]
    docs = {
        10: [*around[:7], "who", "wrote", "war,", "and", "peace", *around], 11: ["The", "capital", "of", "france"],
        12: ["who", "wrote", "war", "and", "play", "yes"], 13: around + long + around, 14: around + long[:100] + around,
        15: around + long[:280] + around, 16: around + long[:340] + around, 17: around + spoilt + around, 18: ["a"] * 85, 19: ["a"] * 60,
    }
    found = benchmark_leaks(
        spark.createDataFrame([(i, " ".join(w)) for i, w in docs.items()], TEXT), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    places = {(r["doc_id"], r["item_id"]): r["first_word"] for r in found}
    assert set(places) == {(10, 1), (11, 2), (13, 4), (16, 4), (17, 4), (18, 5)}
    assert (places[10, 1], places[11, 2], places[13, 4]) == (7, 1, 60)


def test_quotas_are_dealt_out_exactly(spark):
    quotas = {1: 1000, 2: 5, 3: 0, 4: 30_000}
    rows = deal_quotas(spark.createDataFrame(list(quotas.items()), "number int, quota long"), 3).collect()
    sizes = [sum(r["blocks"] for r in rows if r["shard"] == s) for s in range(8)]
    assert max(sizes) - min(sizes) <= 3
    assert {n: sum(r["blocks"] for r in rows if r["number"] == n) for n in quotas} == quotas
    assert all(abs(r["blocks"] - 125) < 60 for r in rows if r["number"] == 1)


def test_mixture_meets_capped_targets(spark):
    sizes = {"a": 4000, "b": 300, "c": 50, None: 2000, "empty": 0}
    rows = [(i, source, " ".join(["w"] * 10)) for source, n in sizes.items() for i in range(n // 10)] + [(1, "empty", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("size", F.lit("x"))
    weight = (F.col("number") - 1) % 3 + 1
    found = mix_sources(docs, weight).collect()
    total, free, target = sum(sizes.values()), {"a": 1, "b": 2, "c": 3, "empty": 1, None: 2}, {}
    while True:
        share = (total - sum(target.values())) / sum(free.values())
        full = [s for s, w in free.items() if share * w > 3 * sizes[s]]
        if not full:
            break
        target |= {s: 3 * sizes[s] for s in full}
        free = {s: w for s, w in free.items() if s not in full}
    target |= {s: share * w for s, w in free.items()}
    for source, size in sizes.items():
        own = [r for r in found if r["source"] == source]
        assert {r["source_size"] for r in own} == {size}
        assert abs(own[0]["target"] - target[source]) < 1e-6
        assert abs(sum(r["taken"] for r in own) - target[source]) <= 32
        assert all(r["taken"] <= 3 * r["size"] for r in own)
    assert sorted(found, key=str) == sorted(mix_sources(docs, weight).collect(), key=str)
    assert mixed_texts(mix_sources(docs, weight)).count() == sum(len(r["draws"]) for r in found)
    assert mix_sources(docs.limit(0), weight).count() == 0


def test_captures_are_judged_by_the_list_of_their_time(spark):
    def day(n):
        return datetime(2026, 1, n)

    changes = [
        ("bad.example", True, day(5)), ("bad.example", False, day(10)), ("bad.example", True, day(5)),
        ("site.example/ads", True, day(1)), ("x.bad.example", True, day(8)), (None, True, day(1)),
    ]
    captures = [
        (1, "http://bad.example/", day(4)), (2, "https://www.BAD.example:80/a", day(5)), (3, "bad.example", day(10)),
        (4, "http://site.example/ads/1?x", day(2)), (5, "http://site.example/adsense", day(2)),
        (6, "http://x.bad.example", day(9)), (7, None, day(9)), (8, "http://bad.example", None), (9, "", day(9)),
    ]
    found = judge_captures(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
        spark.createDataFrame(changes, "entry string, listed boolean, dated timestamp"),
    ).collect()
    assert {r["page_id"]: r["entry"] for r in found if r["blocked"]} == {
        2: "bad.example", 4: "site.example/ads", 6: "x.bad.example"
    }
    assert len(found) == len(captures)


def test_language_stage_labels_texts_and_keeps_those_with_letters(spark):
    columns = "doc_id long, text string, lang string"
    rows = [(1, "lorem ipsum dolor " * 9, "a"), (2, "zwyx qvut kjhg " * 9, "b"), (3, "kjhg zwyx", None), (4, "12", "a"), (5, None, None)]
    kept = corpus_pipeline.keep_texts_with_a_language(spark, spark.createDataFrame(rows, columns), "").collect()
    assert {r["doc_id"]: r["lang"] for r in kept} == {1: "a", 2: "b", 3: "b"}
    unlabelled = spark.createDataFrame([(i, text, None) for i, text, _ in rows], columns)
    kept = corpus_pipeline.keep_texts_with_a_language(spark, unlabelled, "").collect()
    assert {r["doc_id"]: r["lang"] for r in kept} == {1: None, 2: None, 3: None}


def test_stages_take_odd_tables(spark, tmp_path):
    """Empty tables, and columns named like those the stages work with."""
    extra = ["score", "lang_pred", "text_hash", "kept", "spans", "doc", "key", "size"]
    schema = f"doc_id long, text string, lang string, source string, {', '.join(f'{c} string' for c in extra)}"
    rows = [(i, f"alpha beta gamma delta number{i} epsilon zeta", "x", "s", *extra) for i in range(5)]
    spark.createDataFrame([(1, "none of these words")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for table in (rows, []):
        docs = spark.createDataFrame(table, schema)
        for stage, run in corpus_pipeline.STAGES[:-1]:
            docs = run(spark, docs, str(tmp_path))
            assert sorted(tuple(r) for r in docs.collect()) == table, stage
        assert (corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).count() > 0) == bool(table)


def test_pipeline_keeps_clean_documents_and_columns(spark):
    folder = os.environ["TEST_DATA_DIR"]
    for name in ("sf0.001", "odd"):
        docs = spark.read.parquet(f"{folder}/{name}/documents.parquet")
        columns, count = docs.columns, docs.count()
        for stage, run in corpus_pipeline.STAGES[:-1]:
            docs = run(spark, docs, f"{folder}/{name}")
            assert docs.columns == columns, stage
        assert 0.6 * count < docs.count() < count
    assert corpus_pipeline.run(spark, f"{folder}/sf0.001").count() > 0
