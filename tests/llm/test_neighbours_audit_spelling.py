"""Approximate search, filter audit and spelling variants against brute force over small made-up rows."""

import itertools
import re
from collections import Counter

import numpy as np

from tidepool.llm import code_search, filter_audit, queries, spelling


def test_code_search_finds_nearly_all_neighbours(spark, monkeypatch):
    monkeypatch.setattr(code_search, "SHARD_ROWS", 700)
    monkeypatch.setattr(code_search, "QUERY_ROWS", 40)
    rng = np.random.default_rng(1)
    middles = rng.standard_normal((6, 48))
    vectors = middles[rng.integers(0, 6, 2_000)] + rng.standard_normal((2_000, 48)) * 0.7
    vectors[::3] = vectors[0]  # a third of all rows are copies
    odd = [(9_001, None), (9_002, [0.0] * 48), (9_003, [float("nan")] + [1.0] * 47), (9_004, [None] + [1.0] * 47),
           (9_005, [1.0]), (None, [1.0] * 48), (9_006, [float("inf")] * 48)]
    rows = spark.createDataFrame(
        [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(*row, "x") for row in odd],
        "id long, vector array<double>, score string")
    found = code_search.nearest(rows, rows.where("id % 20 = 0"), 10).collect()
    got = {}
    for r in found:
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert set(got) == set(range(0, 2_000, 20)) and all(sorted(g) == list(range(1, 11)) for g in got.values())
    hits = 0
    for query, ranks in got.items():
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        assert all(abs(scores[i] - score) < 1e-9 and i != query for i, score in ranks.values())
        assert [ranks[r] for r in sorted(ranks)] == sorted(ranks.values(), key=lambda x: (-x[1], x[0]))
        tenth = np.sort(scores)[-10]
        hits += sum(score >= tenth - 1e-9 for _, score in ranks.values())
    assert hits >= 0.97 * 10 * len(got)
    assert code_search.nearest(rows.limit(0), rows.limit(0), 10).count() == 0
    # Fewer candidates than asked for: all of them.
    assert code_search.nearest(rows.where("id < 5"), rows.where("id = 0"), 10).count() == 4


def test_trie_keeps_the_smallest_id_of_each_text():
    texts = ["", "a", "ab", "abc" * 2_000, "abc" * 2_000 + "d", "abd", "b", "ab", "", "abc" * 1_999]
    root = filter_audit.Node()
    ends = [filter_audit.insert(root, text, 100 - i) for i, text in enumerate(texts)]
    assert [end.least for end in ends] == [min(100 - i for i, t in enumerate(texts) if t == text) for text in texts]


def plain_audit(documents, labels):
    """The audit, one document and one order at a time."""
    fails, out = {}, Counter()
    for doc_id, text, source in documents:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        checks = [len(words) < 50, 100 * len(set(words)) < 65 * len(words),
                  100 * len(re.findall("[A-Z]", text)) > 5 * len(text), re.search("[#$%&*|]", text),
                  any((t or "") == text and i < doc_id for i, t, _ in documents)]
        fails[doc_id] = (source or "", {letter for letter, check in zip("ABCDE", checks) if check})
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
    removed_at = Counter()
    for order in itertools.permutations("ABCDE"):
        for doc_id, (part, failed) in fails.items():
            quality, toxic = labels.get(doc_id, (None, None))
            for step, letter in enumerate(order, start=1):
                earlier = failed & set(order[:step - 1])
                counts = [not earlier and letter not in failed, not earlier and letter in failed,
                          bool(earlier) and letter in failed, failed == {letter}]
                counts += [counts[1] and quality == 1, counts[1] and toxic == 1]
                removed_at[part, letter] += counts[1]
                for name, count in zip(names, counts):
                    out[part, "".join(order), step, name] += count
    return {(part, order, step): (*(out[part, order, step, name] for name in names), removed_at[part, order[step - 1]])
            for part, order, step, _ in out}


def test_filter_audit_equals_plain_walk(spark, tmp_path):
    varied = " ".join(f"word{i}" for i in range(60))
    texts = [None, "", varied, varied, varied + " |", "THE " * 60, "same " * 70, varied.upper(), "é日 x " * 55, varied + "x" * 40_000]
    # A third of all documents hold one text; many share a long beginning.
    documents = [(i, varied if i % 3 == 0 else texts[i % 10] if i % 2 else f"{varied * 3}{i % 7}", [None, "a", "b"][i % 4 % 3])
                 for i in range(120)]
    labels = {i: (i % 2, i % 5 == 0) for i in range(0, 120, 3)}
    spark.createDataFrame([(*d, "x") for d in documents], "doc_id long, text string, source string, words string").repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, q, int(t)) for i, (q, t) in labels.items()] * 2, "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in queries.filter_interactions(spark, str(tmp_path)).collect()}
    assert got == plain_audit(documents, labels)


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_spelling_variants_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    words = {"".join(rng.choice(list("abé"), rng.integers(6, 10))) for _ in range(500)} | {"a" * 6, "a" * 7, "ab" * 4, "ab" * 4 + "a", "x" * 900, "x" * 901}
    counts = {word: int(5 ** rng.integers(1, 6)) for word in sorted(words)}
    got = {r.word: r for r in spelling.variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    forms = {}
    for word, n in counts.items():
        near = [other for other in counts if one_edit(word, other)]
        best = min(near, key=lambda other: (-counts[other], other), default=None)
        forms[word] = best if best and counts[best] >= 5 * n else None
        assert (got[word].n, got[word].n_near, got[word].form) == (n, len(near), forms[word])
        assert got[word].form_n == (counts[forms[word]] if forms[word] else None)
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        assert got[word].root == root
    assert len(got) == len(counts)


def test_words_are_runs_of_latin_letters(spark):
    texts = [None, "", "Straße École ÉCOLE école naïveté-Naïveté 日本語 x1y", "École " * 4 + "zebras" * 5_000]
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    got = {r.word: r.n for r in spelling.word_counts(rows, min_length=5, min_count=1).collect()}
    # Only A-Z is put in lower case.
    assert got == {"straße": 1, "École": 6, "école": 1, "naïveté": 2, "zebras" * 5_000: 1}
