"""Duplicate search against brute force over small rows that each test builds."""

import random

import pytest
from pyspark.sql import functions as F

from tidepool.llm import decontaminate, line_dedup, simhash
from tidepool.llm.components import components


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(line: str, n: int, rng: random.Random) -> str:
    for _ in range(n):
        at, kind = rng.randrange(len(line)), rng.randrange(3)
        line = line[:at] + (rng.choice("xyzé") if kind else "") + line[at + (kind != 1):]
    return line


def test_repeated_lines_match_brute_force(spark):
    rng = random.Random(5)
    lines = ["".join(rng.choice("abcdef ") for _ in range(rng.randrange(30, 60))).strip().ljust(30, "q") for _ in range(12)]
    texts = ["\n".join(edited(rng.choice(lines), rng.randrange(4), rng) for _ in range(4)) for _ in range(40)]
    texts += ["short\nshort\n\n", "short", None, "", "\n\n", "x" * 50_000]
    # One large group of near copies, not all of them near each other.
    texts += [edited("many copies of this line differ a little", rng.randrange(5), rng) for _ in range(80)]
    rows = list(enumerate(texts))
    found = {(r.doc_id, x.line_no, x.first_doc_id) for r in line_dedup.line_report(
        spark.createDataFrame(rows, "doc_id long, text string")).collect() for x in r.repeats}
    seen, want = [], set()
    for doc, text in rows:
        for at, line in enumerate((text or "").split("\n")):
            line = line.strip(" ")
            if line:
                first = next((d for d, s in seen if line == s or min(len(line), len(s)) >= 30
                              and abs(len(s) - len(line)) <= 2 and edits(line, s) <= 2), None)
                if first is not None:
                    want.add((doc, at, first))
                seen.append((doc, line))
    assert found == want and len(want) > 40


def test_removing_repeated_lines_keeps_rows_and_columns(spark):
    rows = [(1, "one line\nanother", "x"), (2, "one line\nnew", "y"), (None, None, None), (3, "one line", "z")]
    out = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, line string"))
    assert out.columns == ["doc_id", "text", "line"]
    assert {r.doc_id: r.text for r in out.collect()} == {1: "one line\nanother", 2: "new", 3: "", None: None}


def test_near_duplicate_groups_match_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    base = [[rng.choice(words) for _ in range(120)] for _ in range(15)]
    texts = [None, "", "One", "one", "a b c"]
    for _ in range(150):
        copy = list(rng.choice(base))
        for _ in range(rng.randrange(4)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(" ".join(copy))
    rows = list(enumerate(texts)) + [(7, texts[7])]
    prints = {i: simhash.text_fingerprint(t, 4) for i, t in rows}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            least = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
            changed, group[i] = changed or least < group[i], min(least, group[i])
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = simhash.near_duplicates(frame, 4, 4).collect()
    assert len(found) == len(rows)
    assert all(r.fingerprint == f"{prints[r.doc_id]:016x}" and r.component_id == group[r.doc_id] for r in found)
    kept = [r.doc_id for r in simhash.keep_one_of_each(frame, 4, 4).collect()]
    assert sorted(kept) == sorted(set(group.values()))


def test_components_of_a_chain_and_no_edges(spark):
    chain = [(i, i + 1) for i in range(50)] + [(100, 101), (5, 5), (None, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(51)}, 100: 100, 101: 100}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("replaced", [0, 1, 2])
def test_benchmark_passages_are_found_despite_replaced_words(spark, replaced):
    rng = random.Random(replaced)
    passage = [f"token{i}" for i in range(13)]
    rows = []
    for doc in range(30):
        copy = list(passage)
        for at in rng.sample(range(13), replaced):
            copy[at] = "other"
        rows.append((doc, " ".join(f"pad{rng.randrange(999)}" for _ in range(rng.randrange(30))) + " " + " ".join(copy) + " end."))
    clean = [(100, " ".join(f"clean{i}" for i in range(400))), (101, None), (102, ""), (103, " ".join(passage[:6]))]
    documents = spark.createDataFrame(rows + clean, "doc_id long, text string").withColumn("item_id", F.lit("clash"))
    items = spark.createDataFrame([(1, " ".join(passage).upper()), (2, None), (3, ""), (4, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.overlaps(documents, items).collect()}
    assert found == {(doc, 1) for doc, _ in rows}
    left = decontaminate.remove_contaminated(documents, items)
    assert left.columns == documents.columns and {r.doc_id for r in left.collect()} == {doc for doc, _ in clean}


def overlaps_plainly(words, item):
    """Whether a text holds an item, or 13 words of a longer one, with at most two words in 13 replaced."""
    if len(item) < 13:
        return any(13 * sum(a != b for a, b in zip(item, words[s:s + len(item)])) <= 2 * len(item)
                   for s in range(len(words) - len(item) + 1))
    same = lambda i, s: 0 <= i + s < len(words) and words[i + s] == item[i]
    return any(sum(same(i, s) for i in range(at, at + 13)) >= 11
               for at in range(len(item) - 12) for s in range(-len(item), len(words)))


def test_benchmark_items_of_every_length_match_brute_force(spark):
    rng = random.Random(3)
    word = lambda: rng.choice("abcdefghijklmnopqrstuvwxyz") * 2
    items = {n: [word() for _ in range(n)] for n in range(1, 24)}
    texts = []
    for item in list(items.values()) * 6:
        held = [word() if rng.random() < 0.12 else w for w in item]
        texts.append([word() for _ in range(rng.randrange(4))] + held[rng.randrange(2) * rng.randrange(3):] + [word() for _ in range(rng.randrange(4))])
    documents = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(n, " ".join(t)) for n, t in items.items()], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.overlaps(documents, benchmark).collect()}
    assert found == {(i, n) for i, t in enumerate(texts) for n, item in items.items() if overlaps_plainly(t, item)}


def test_lines_are_removed_beside_columns_of_any_name(spark):
    line = "A line that is long enough to be compared with others."
    rows = [(1, 5, f"{line}\nOne.", 6, 7), (2, 5, f"{line}\nTwo.", 6, 7), (3, 5, None, 6, 7)]
    documents = spark.createDataFrame(rows, "doc_id long, text_hash int, text string, repeats int, others int")
    left = line_dedup.remove_repeated_lines(documents)
    assert left.columns == documents.columns
    assert sorted(map(tuple, left.collect())) == [rows[0], (2, 5, "Two.", 6, 7), rows[2]]
