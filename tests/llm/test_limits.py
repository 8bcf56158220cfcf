"""Large ids beside missing ones, long texts, common phrases and clashing columns."""

from __future__ import annotations

import tracemalloc

import numpy as np

import corpus_pipeline
from florum.llm import decontamination, line_dedup, near_duplicates, packing, set_links, token_store, tokens
from florum.session import work_path

LARGE = 2**60 + 1
IDS = [(LARGE, "one text"), (None, "no id"), (5, "five")]


def test_ids_stay_exact_beside_missing_ones(spark):
    docs = spark.createDataFrame(IDS, "doc_id bigint, text string").coalesce(1)
    packed = packing.pack(docs, tokens.tokenizer_file("byte_bpe_50k.tiktoken"))
    assert packed.schema["doc_id"].dataType == docs.schema["doc_id"].dataType
    assert {r.doc_id for r in packed.collect()} == {LARGE, None, 5}
    assert {r.doc_id for r in near_duplicates.near_duplicates(docs).collect()} == {LARGE, None, 5}
    store = token_store.write_store(docs, work_path(spark, "tokens"), tokens.tokenizer_file("word_bpe_49k.json"), end_id=2)
    found = token_store.read_ids(store, token_store.look_up(store, docs.select("doc_id")))
    assert {r.doc_id for r in found.collect()} == {LARGE, None, 5}


def test_lines_of_a_very_long_text(spark):
    """100,000 lines, every other one shared by all three texts; only the last keeps those."""
    texts = [(i, "\n".join(f"line {k} of text {i if k % 2 else 'any'}, long enough" for k in range(100_000))) for i in (1, 2, 3)]
    found = {r.doc_id: r for r in line_dedup.drop_repeated_lines(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()}
    assert {i: (r.n_lines, r.n_dropped) for i, r in found.items()} == {1: (100_000, 50_000), 2: (100_000, 50_000), 3: (100_000, 0)}
    assert found[1].text == "\n".join(texts[0][1].split("\n")[1::2]) and found[3].text == texts[2][1]


def test_phrase_common_to_texts_and_items_makes_no_pairs(spark, monkeypatch):
    """All hold the same phrase; only texts with an item of their own may be tiled."""
    phrase = "which of the following is right"
    items = [(i, f"{phrase} " + " ".join(f"i{i}w{k}" for k in range(40))) for i in range(50)]
    docs = [(i, f"{phrase} " + " ".join(f"d{i}w{k}" for k in range(60))) for i in range(50)] + [(100 + i, f"so {t} end") for i, t in items[:5]]
    tiled = []
    frame = spark.createDataFrame(docs, "doc_id bigint, text string")
    original = type(frame).mapInPandas

    def counted(df, function, schema):
        if "coverage" in str(schema):
            tiled.append(df.count())
        return original(df, function, schema)

    monkeypatch.setattr(type(frame), "mapInPandas", counted)
    leaks = decontamination.find_leaks(frame, spark.createDataFrame(items, "item_id bigint, text string"))
    assert {r.item_id for r in leaks.collect()} == {0, 1, 2, 3, 4} and tiled == [5]


def plain_tiles(text, item, least):
    """Greedy string tiling by trying every pair of positions again for each tile."""
    used_text, used_item, tiles = set(), set(), []
    while True:
        best = (0, 0, 0)
        for a in range(len(text)):
            for b in range(len(item)):
                n = 0
                while a + n < len(text) and b + n < len(item) and text[a + n] == item[b + n] and a + n not in used_text and b + n not in used_item:
                    n += 1
                best = min(best, (-n, a, b))
        n, a, b = -best[0], *best[1:]
        if n < least:
            return tiles
        tiles.append((a, b, n))
        used_text |= set(range(a, a + n))
        used_item |= set(range(b, b + n))


def test_tiles_do_not_depend_on_the_parts_matched_at_a_time(monkeypatch):
    draw = np.random.default_rng(4)
    for at_once in (1, 7, 50, 1 << 20):
        monkeypatch.setattr(decontamination, "MATCHES_AT_ONCE", at_once)
        for kinds in (1, 2, 3, 6) * 5:
            text, item = (draw.integers(0, kinds, draw.integers(3, n)).astype(np.uint64) for n in (40, 25))
            assert decontamination.tile(text, item, 3) == plain_tiles(text.tolist(), item.tolist(), 3)


def test_one_word_repeated_in_text_and_item_fits_in_memory():
    tracemalloc.start()
    try:
        tiles = decontamination.tile(np.ones(200_000, np.uint64), np.ones(100, np.uint64))
        assert tiles == [(0, 0, 100)] and tracemalloc.get_traced_memory()[1] < 200e6
    finally:
        tracemalloc.stop()


def test_pipeline_keeps_columns_of_its_users(spark):
    docs = spark.createDataFrame([(i, f"text {i}\na line that all of the texts share", 7, 8, 9) for i in range(4)],
                                 "doc_id bigint, text string, n_lines int, n_dropped int, score int")
    kept = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert kept.columns == docs.columns
    assert {tuple(r)[2:] for r in kept.collect()} == {(7, 8, 9)}


def test_sketch_postings_are_shuffled_once(spark):
    """The largest table of the search goes over the network by value once, whatever its size."""
    classes = spark.range(40).selectExpr("id", "4L as n", "transform(sequence(0, 3), i -> (id div 2) * 4 + i) as sketch")
    lists = near_duplicates._lists(classes, 85)
    assert lists.select("id").distinct().count() == 40
    assert lists._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(value") == 1


def test_only_compared_texts_are_shuffled(spark):
    """Texts of documents that meet no other one are left out before the join with the groups."""
    docs = spark.createDataFrame([(i, f"text number {i}") for i in range(50)], "doc_id bigint, text string")
    groups = spark.createDataFrame([(1, 3, [0]), (1, 4, [0])], "key bigint, id bigint, to array<int>")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        loaded = set_links.with_shingles(docs, "doc_id", "text", 3)(groups)
        assert {r.id for r in loaded.collect()} == {3, 4}
        plan = loaded._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" in plan and "LeftSemi" in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
