"""Languages, spelling variants and the filter audit on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from furrow.llm import filter_audit, languages, spelling_variants

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "erg", "ein", "ung"], "cc": ["que", "oux", "éa", "ille"]}


def prose(lang: str, words: int, seed: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices(SYLLABLES[lang], k=r.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [(prose(lang, 80, i), lang) for lang in SYLLABLES for i in range(20)]
    rows += [(None, "aa"), ("", "bb"), ("12 34", "no letters"), (prose("aa", 50, 99), None)]
    return languages.learn_profiles(spark.createDataFrame(rows, "text string, lang string"))


def test_languages_of_mixed_texts(spark, profiles):
    assert profiles.names == ["aa", "bb", "cc"]
    texts = [prose("aa", 60, 500), prose("bb", 60, 501).upper(), prose("aa", 300, 502) + " " + prose("cc", 100, 503), None, "", "1 + 1 = 2", "k"]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts * 2)], "doc_id long, text string, languages string")
    rows = languages.mark_languages(docs, profiles).orderBy("doc_id").collect()
    found = [{x.lang: x.share for x in r.languages} for r in rows]
    assert found[:7] == found[7:]
    assert [list(f) for f in found[:6]] == [["aa"], ["bb"], ["aa", "cc"], [], [], []] and len(found[6]) == 1
    assert 0.1 < found[2]["cc"] < 0.45 and all(0.999 < sum(f.values()) < 1.001 for f in found if f)


def test_very_long_text_has_one_language(profiles):
    assert [lang for lang, _ in languages.language_shares(prose("bb", 200_000, 1), profiles)] == ["bb"]


def test_no_labelled_text(spark):
    none = languages.learn_profiles(spark.createDataFrame([], "text string, lang string"))
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert [r.languages for r in languages.mark_languages(docs, none).collect()] == [[]]


def test_held_out_documents_get_their_language(spark, tables_dir):
    labels = dict(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "lang").collect())
    rows = [r for r in languages.language_report(spark, tables_dir).collect() if r.held_out]
    assert sum(r.lang_pred == labels[r.doc_id] for r in rows) >= 0.95 * len(rows) > 20


def plain_variants(counts, ratio=spelling_variants.RATIO):
    """Compare all pairs: (form, root, near words, count of the form) of every word."""

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    form, n_near = {}, {}
    for word, n in counts.items():
        others = [w for w in counts if near(w, word)]
        n_near[word] = len(others)
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= ratio * n else None

    def root(word):
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), n_near[w], counts.get(form[w])) for w in counts}


def test_variants_equal_a_comparison_of_all_pairs(spark):
    r = random.Random(3)
    counts = {"".join(r.choices("aabé", k=r.randint(1, 5))): r.choice([1, 9, 10, 100, 1000, 1000]) for _ in range(250)}
    words = spark.createDataFrame([(w, n, "x") for w, n in [*counts.items(), (None, 5)]], "word string, n int, form string")
    got = {x.word: (x.form, x.root, x.n_near, x.form_n) for x in spelling_variants.group_variants(words).collect()}
    assert got == plain_variants(counts)
    assert any(root not in (form, word) and form for word, (form, root, *_) in got.items())  # chains occur


def test_words_are_runs_of_letters(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "WORDS_IN_MEMORY", 2)
    long = "q" * 300_000
    texts = ["Harbours harbours, HARBOURS", "ÉTRANGER étranger Étranger", "seven77letters", None, "", "once-only", f"{long} {long}"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    words = spelling_variants.count_words(docs)
    assert {tuple(w) for w in words.collect()} == {("harbours", 3), ("Étranger", 2), (long, 2)}
    assert {(w.word, w.n_near) for w in spelling_variants.group_variants(words).collect()} == {("harbours", 0), ("Étranger", 0), (long, 0)}
    assert spelling_variants.group_variants(spelling_variants.count_words(docs.limit(0))).count() == 0


def plain_audit(docs, labels):
    """Apply the filters one after the other in every order."""
    first = {}
    for key, text, _ in docs:
        first[text or ""] = min(first.get(text or "", 1 << 63), 1 << 62 if key is None else key)
    sets = Counter()
    for key, text, part in docs:
        full, words = text or "", (text or "").encode().split()
        fails = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", full)) > 2 * len(full),
                 bool(re.search(r"[#$%&*|]", full)), first[full] < (1 << 62 if key is None else key)]
        sets[part or "", "".join(f for f, bad in zip("ABCDE", fails, strict=True) if bad), labels.get(key, (0, 0))] += 1
    out, shapley = defaultdict(Counter), Counter()
    for order in map("".join, permutations("ABCDE")):
        for (part, fails, (good, toxic)), n in sets.items():
            gone = False
            for step, f in enumerate(order, 1):
                row = out[part, order, step]
                row["unique_fails"] += n * (fails == f)
                if f in fails and not gone:
                    gone = True
                    row.update(removed=n, good_lost=n * good, toxic_lost=n * toxic)
                    shapley[part, f] += n
                elif f in fails:
                    row["redundant"] += n
                elif not gone:
                    row["kept"] += n
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
    return {(*k, *[v[c] for c in names], shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


@pytest.fixture(scope="module")
def audited(tmp_path_factory, spark):
    """Documents in files of falling ids, so that earlier ones turn out to be copies later."""
    r = random.Random(8)
    texts = [None, "", "Two Words", prose("aa", 250, 1), prose("aa", 250, 1) + " $", "word " * 250, prose("cc", 199, 2), prose("bb", 60_000, 3)]
    docs = [(i, r.choice(texts), r.choice(["x", "y", None])) for i in range(120)]
    docs += [docs[5], docs[5], (None, "Two Words", "x"), (None, "nowhere else", "y"), (None, "nowhere else", "y")]
    folder = str(tmp_path_factory.mktemp("audit"))
    order = sorted(docs, key=lambda d: -1 if d[0] is None else -d[0])
    for i in range(0, len(order), 25):
        spark.createDataFrame([(*d, 7) for d in order[i : i + 25]], "doc_id long, text string, source string, failed int").coalesce(1) \
            .write.mode("append").parquet(f"{folder}/documents.parquet")
    labels = {i: (i % 3 == 0, i % 5 == 0) for i in range(0, 120, 2)}
    rows = [(i, int(g), int(t)) for i, (g, t) in labels.items()] * 2 + [(None, 1, 1), (3, None, None)]
    spark.createDataFrame(rows, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, docs, labels


@pytest.mark.parametrize("bytes_per_batch", [1, filter_audit.BYTES_PER_BATCH])
def test_audit_equals_filters_in_every_order(spark, audited, bytes_per_batch):
    folder, docs, labels = audited
    got = {tuple(r) for r in filter_audit.filter_audit_report(spark, folder, bytes_per_batch).collect()}
    assert got == plain_audit(docs, labels)


def test_audit_goes_on_with_new_files(spark, scratch):
    session = filter_audit.state_session(spark)
    labels = session.createDataFrame([], "doc_id long, quality int, toxic int")

    def arrive(*rows):
        spark.createDataFrame(rows, "doc_id long, text string, source string").write.mode("append").parquet(f"{scratch}/in")
        stream = session.readStream.schema("doc_id long, text string, source string").parquet(f"{scratch}/in")
        filter_audit.count_failures(stream, labels, f"{scratch}/out")
        return {(r.part, r.failed): r.n for r in filter_audit.read_counts(spark, f"{scratch}/out").collect()}

    assert arrive((9, "same", "late")) == {("late", 1): 1}
    assert arrive((4, "same", "early")) == {("late", 17): 1, ("early", 1): 1}


def test_audit_without_documents(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert filter_audit.filter_audit_report(spark, scratch).count() == 0
