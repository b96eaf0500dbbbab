"""Quality rules, recurring lines, near duplicates, repeats and test items on small made-up texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from furrow.llm import contamination, lines, quality, repeats, simhash
from furrow.operators.components import connected_components

SCHEMA = "doc_id long, text string, quality string, leaks int"  # two names clash with result columns


def table(spark, texts, first=0):
    return spark.createDataFrame([(first + i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)


def prose(n: int, seed: int) -> str:
    """Made-up words, so that no two texts agree by chance."""
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefghij", k=r.randint(3, 7))) for _ in range(n))


def test_quality_counts_equal_a_plain_count(spark):
    r = random.Random(1)
    texts = ["", None, " \n\t ", "a b", "word " * 30, "é ü x\x0by\n\nx", "same line here\nsame line here\nother"]
    texts += [" ".join(r.choice(["a", "b", "#c", "d\n", "the"]) for _ in range(r.randint(1, 60))) for _ in range(40)]
    rows = quality.judge_texts(table(spark, texts)).select("doc_id", "quality.*", "base_failed", "kept").collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        words = [w.decode() for w in text.encode().split()]
        full = [x for x in text.split("\n") if x.encode().split()]
        seen = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        covered = {j for i in range(len(words) - 7) if seen[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(full) - len(set(full)), len(covered)
        )
        assert row.n_symbols == sum(text.count(c) for c in "#*$%&|<>")
        assert row.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (row.kept and row.base_failed)


def test_quality_keeps_prose_and_drops_noise(spark):
    good = "The sea was calm and the boats came in with the tide while we sat on the wall and ate our bread in the sun."
    noise = " ".join(f"{w}$$$" for w in prose(40, 2).split())
    rows = quality.judge_texts(table(spark, [good, noise, good.upper().replace(" ", "!! ")])).orderBy("doc_id")
    assert [r.kept for r in rows.collect()] == [True, False, False]


def test_recurring_template_goes_and_copied_document_stays(spark):
    boilerplate = ["Page {} of this free newsletter for members", "\n"]
    texts = [f"{prose(12, i)}\n{boilerplate[0].format(i)}\n{prose(9, 100 + i)}" for i in range(12)]
    copied = "\n".join(prose(11, 500 + i) for i in range(4))
    docs = table(spark, [*texts, *[copied] * 15, None, "", boilerplate[0].format(77)])
    rows = {r.doc_id: r for r in lines.drop_recurring_lines(docs).collect()}
    assert len(rows) == 30
    for i in range(12):
        assert rows[i].dropped_lines == [1] and rows[i].text == f"{prose(12, i)}\n{prose(9, 100 + i)}"
    assert all(rows[i].text == copied for i in range(12, 27))
    assert rows[27].text is None and rows[28].text == "" and rows[29].text == ""


def test_boilerplate_of_several_lines_goes(spark):
    footer = ["You read this on the village notice board", "Ask the clerk before you copy any page", "The board is cleared on every first Monday"]
    block = [f"{prose(15, i)}\n{prose(15, 50 + i)}\n" + "\n".join(footer) for i in range(12)]
    spaced = [f"{prose(15, 100 + i)}\n\nThis paragraph stands in every single letter\n\n{prose(15, 150 + i)}" for i in range(12)]
    rows = {r.doc_id: r.dropped_lines for r in lines.drop_recurring_lines(table(spark, block + spaced)).collect()}
    assert rows == {i: [2, 3, 4] if i < 12 else [2] for i in range(24)}


def test_boilerplate_in_many_copies_goes(spark):
    notice = "Printed by the harbour press for its readers"
    copied = f"{prose(20, 900)}\n{notice}\n{prose(20, 901)}"
    texts = [f"{prose(20, i)}\n{notice}\n{prose(20, 50 + i)}" for i in range(12)] + [copied] * 40
    rows = lines.drop_recurring_lines(table(spark, texts)).collect()
    assert len(rows) == 52 and all(r.dropped_lines == [1] for r in rows)


def test_short_lines_recur_word_for_word(spark):
    texts = [f"{prose(20, i)}\nAll rights reserved.\nRoom {i}\n{i}\n\n{prose(20, 50 + i)}" for i in range(12)]
    rows = lines.drop_recurring_lines(table(spark, texts), similarity=0.5).collect()
    assert len(rows) == 12 and all(r.dropped_lines == [1] for r in rows)


def test_ordinary_short_lines_stay(spark):
    r = random.Random(6)
    texts = []
    for i in range(60):
        body = [prose(12, 60 * i + j) for j in range(12)]
        for line in ("And.", "The end of", "Why?"):
            body.insert(r.randrange(len(body) + 1), line)
        texts.append("\n".join(["All rights reserved.", *body] if i % 2 else [*body, "All rights reserved."]))
    rows = {x.doc_id: x.dropped_lines for x in lines.drop_recurring_lines(table(spark, texts)).collect()}
    assert rows == {i: [0] if i % 2 else [15] for i in range(60)}


def test_stages_keep_one_of_identical_rows_and_the_columns_of_the_input(spark, scratch):
    good = "The sea was calm and the boats came in with the tide while we sat on the wall and ate our bread in the sun."
    schema = "doc_id long, text string, quality string, kept int, dropped_lines int, leaks string"
    rows = [(i, f"{good} {prose(40, i)}", "mine", 5, 6, "own") for i in range(3)]
    docs = spark.createDataFrame(rows * 2, schema)
    spark.createDataFrame([(1, prose(30, 900))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    first_of_each = corpus_pipeline.keep_one_of_each(spark, docs, scratch)
    assert sorted(map(tuple, first_of_each.collect())) == rows
    for stage in (corpus_pipeline.drop_boilerplate, corpus_pipeline.drop_contaminated):
        kept = stage(spark, docs, scratch)
        assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == sorted(rows * 2)
    judged = corpus_pipeline.keep_good_texts(spark, spark.createDataFrame([(1, good, "mine", 5, 6, "own")], schema), scratch)
    assert [tuple(x) for x in judged.collect()] == [(1, good, "mine", 5, 6, "own")]


def test_documents_without_an_id_stay(spark):
    docs = table(spark, [prose(60, 1), prose(60, 1), prose(60, 2)])
    docs = docs.union(spark.createDataFrame([(None, prose(60, 3), "x", 1)], SCHEMA))
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "").collect()
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in kept) == [(False, 0), (False, 2), (True, 0)]


def test_template_generalises_words_that_differ():
    leaf = lines.Leaf(similarity=0.7)
    assert leaf.place("sent by anna from my phone") == 0
    assert leaf.place("sent by jonas from my phone") == 0
    assert leaf.place("sent by the end of may") == 1


def slow_fingerprint(text, size=3):
    import xxhash

    words = text.encode().lower().split()
    parts = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_and_postings():
    for text in ("", "One", "One TWO", "a b c d a b c", prose(50, 3), "É é Ä"):
        assert simhash.fingerprint(text) == slow_fingerprint(text)
    for bits in range(5):
        groups = simhash.posting_positions(bits)
        from itertools import combinations

        assert all(any(not set(g) & set(d) for g in groups) for d in combinations(range(8), bits))


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    r = random.Random(4)
    centres = [r.getrandbits(64) for _ in range(12)]
    prints = [c ^ sum(1 << b for b in r.sample(range(64), r.randint(0, 4))) for c in centres for _ in range(15)]
    links = [(a, b) for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 3]
    import numpy as np

    found = list(simhash.connecting_links(np.array(prints, np.uint64), 3))
    assert classes(links, len(prints)) == classes(found, len(prints)) and len(found) < len(prints)


def classes(links, n):
    parent = list(range(n))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((root(int(a)), root(int(b))))
        parent[b] = a
    return [root(i) for i in range(n)]


def test_near_duplicate_components(spark):
    long = prose(400, 5)
    texts = [long, prose(300, 6), long, long.replace(long.split()[7], "changed", 1), None, "", "  "]
    rows = {r.doc_id: r for r in simhash.near_duplicates(table(spark, texts, first=3)).collect()}
    prints = [slow_fingerprint(t or "") for t in texts]
    links = [(a, b) for a in range(7) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 3]
    assert [rows[i + 3].component_id - 3 for i in range(7)] == classes(links, 7)
    assert simhash.near_duplicates(table(spark, [])).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


@pytest.mark.parametrize("seed", range(3))
def test_repeats_equal_brute_force(spark, seed):
    r = random.Random(seed)
    passages = [prose(r.randint(15, 70), 50 + i) for i in range(4)]
    texts = [" ".join(r.choice([*passages, prose(9, r.random())]) for _ in range(r.randint(0, 6))) for _ in range(25)]
    texts += ["x " * 70, "x " * 30, None, "", "one two", texts[0], "a b " * 40]
    rows = {x.doc_id: x for x in repeats.remove_repeats(table(spark, texts)).collect()}
    seen = set()
    for i, text in enumerate(texts):
        words = (text or "").split()
        gone = set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                gone.update(range(at, at + 20))
            seen.add(window)
        kept = " ".join(w for j, w in enumerate(words) if j not in gone)
        assert (rows[i].n_words, rows[i].n_removed, rows[i].kept_text) == (len(words), len(gone), kept)
        assert sum(b - a for a, b in rows[i].passages) == len(gone)


def test_common_phrase_takes_two_rows_a_batch(spark):
    phrase = "it goes without saying that all"
    texts = [f"{prose(30, i)} {phrase} {prose(30, 1000 + i)}" for i in range(400)]
    texts += [texts[7], f"new start {texts[9]}"]
    docs = table(spark, texts).repartition(4)
    batches = docs.select("doc_id", "text").mapInArrow(repeats._seeds(20, 6), "gram long, reach long, key long, at int, known boolean, recurs boolean")
    assert batches.groupBy("gram").count().agg(F.max("count")).first()[0] <= 8
    removed = {r.doc_id: r.n_removed for r in repeats.remove_repeats(docs).collect() if r.n_removed}
    assert removed == {400: 66, 401: 66}


def test_repeated_rows_are_one_document(spark):
    text = prose(60, 9)
    docs = table(spark, [text]).union(table(spark, [text])).union(table(spark, [text], first=5))
    docs = docs.union(spark.createDataFrame([(None, text, "", 0)], SCHEMA))
    rows = sorted((r.doc_id is None, r.doc_id or 0, r.n_removed) for r in repeats.remove_repeats(docs).collect())
    assert rows == [(False, 0, 0), (False, 0, 0), (False, 5, 60), (True, 0, 0)]


def edit_distance_in(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_bit_parallel_distance_equals_the_table():
    r = random.Random(8)
    for _ in range(300):
        item, text = ("".join(r.choices("abc", k=r.randint(1, n))) for n in (12, 30))
        exact = edit_distance_in(item, text)
        match = contamination.best_match(item, text, 4)
        assert (match[0] if match else 5) == min(exact, 5)


def test_contamination_finds_edited_items(spark):
    item = prose(30, 11)
    edited = item[:40].upper() + "X" + item[41:90] + item[92:]
    far = " ".join(w[::-1] for w in item.split())
    texts = [f"{prose(50, 12)}\n{item}", f"{prose(10, 13)}  {edited} {prose(5, 14)}", far, None, "", item[: len(item) // 2]]
    items = spark.createDataFrame([(1, item), (1, item), (2, prose(40, 15)), (3, None), (None, item), (4, "short")], "item_id long, text string")
    rows = contamination.mark_contamination(table(spark, texts), items).orderBy("doc_id").collect()
    assert [[(x.item, x.distance) for x in r.leaks] for r in rows] == [[(1, 0)], [(1, 3)], [], [], [], []]
    blocks = contamination.mark_contamination(table(spark, texts), items, block_chars=1).orderBy("doc_id").collect()
    assert [len(r.leaks) for r in blocks] == [1, 1, 0, 0, 0, 0]
    assert contamination.mark_contamination(table(spark, texts), items.limit(0)).where(F.size("leaks") > 0).count() == 0


@pytest.mark.parametrize("block_chars", [150, contamination.BLOCK_CHARS])
def test_contamination_equals_an_exhaustive_search(spark, block_chars):
    r = random.Random(21)
    items = {i: prose(r.randint(6, 12), 300 + i) for i in range(12)}

    def edited(text):
        for _ in range(r.randint(0, 5)):
            at = r.randrange(len(text))
            text = text[:at] + r.choice(["", "x", text[at] + "y"]) + text[at + 1 :]
        return text

    texts = [" ".join([prose(5, i), *(edited(r.choice(list(items.values()))) for _ in range(r.randint(0, 2)))]) for i in range(40)]
    texts += [texts[0], texts[1], None]
    table_of_items = spark.createDataFrame(list(items.items()), "item_id long, text string")
    docs = table(spark, texts).withColumn("leaks", F.lit(1)).withColumn("digest", F.lit("mine"))
    rows = contamination.mark_contamination(docs, table_of_items, block_chars=block_chars).collect()
    assert len(rows) == len(texts) and {x.digest for x in rows} == {"mine"}
    hits = 0
    for row in rows:
        text = contamination.normal_form(row.text)
        exact = {i: edit_distance_in(contamination.normal_form(item), text) for i, item in items.items()}
        want = {i: d for i, d in exact.items() if d <= int(len(contamination.normal_form(items[i])) * contamination.ERROR_SHARE)}
        assert {x.item: x.distance for x in row.leaks} == want
        hits += any(want.values())
    assert hits > 3


def test_short_items_are_found_as_whole_words(spark):
    items = spark.createDataFrame([(1, "Who wrote  Faust?"), (2, "art"), (3, " ")], "item_id long, text string")
    docs = table(spark, ["Quiz: who wrote faust? Goethe", "who wrote Fausts?", "a party, then art.", "the start"])
    rows = contamination.mark_contamination(docs, items).orderBy("doc_id").collect()
    assert [[tuple(x) for x in r.leaks] for r in rows] == [[(1, 0, 6, 22)], [], [(2, 0, 14, 17)], []]


def test_reports_cover_every_document(spark, tables_dir):
    n = spark.read.parquet(f"{tables_dir}/documents.parquet").count()
    for report in (quality.quality_report, lines.recurring_line_report, simhash.near_duplicate_report, repeats.repeat_report):
        assert report(spark, tables_dir).select("doc_id").distinct().count() == n
    text = spark.read.parquet(f"{tables_dir}/documents.parquet").orderBy("doc_id").first().text
    first = repeats.repeat_report(spark, tables_dir).orderBy("doc_id").first()
    assert first.n_removed or first.kept_sha256 == hashlib.sha256(b" ".join(text.encode().split())).hexdigest()
