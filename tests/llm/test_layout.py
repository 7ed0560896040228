"""Sharding, packing, search and page extraction: laws, exact round trips and brute force."""

import os
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidepool.llm import extraction, packing, sharding, topk

TEXTS = [None, "", "One sentence. Another one!\n", "word " * 9_000, "x" * 5_000, "naïve 日本語 🙂", "  \n\n  ", "a<|endoftext|> b <|endoftext|>"]


def test_shards_are_balanced_and_slots_gapless(spark):
    # A third of all rows share one key.
    rows = [(i if i % 3 else 7, i) for i in range(2_000)] + [(None, 1), (None, 1)]
    out = sharding.assign(spark.createDataFrame(rows, "doc_id long, size long").repartition(7), ["doc_id"], 24).collect()
    assert Counter((r.doc_id, r.size) for r in out) == Counter(rows)
    slots = {}
    for r in out:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots.get(shard, [])) for shard in range(24)]
    assert max(sizes) - min(sizes) <= 1
    assert sharding.assign(spark.createDataFrame([], "doc_id long"), ["doc_id"], 24).count() == 0


def test_one_more_shard_moves_few_rows(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "doc_id")
    before, after = (sharding.assign(rows, ["doc_id"], n).select("doc_id", F.col("shard").alias(f"s{n}")) for n in (24, 25))
    assert before.join(after, "doc_id").where("s24 <> s25").count() < 20_000 * 0.35


def test_packed_ids_are_those_of_the_documents(spark):
    texts = TEXTS * 3
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for i, t in enumerate(texts)}
    pieces = packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)).collect()
    done, filled = Counter(), Counter()
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == done[p.doc_id] and p.doc_tokens == len(want[p.doc_id])
        assert p.ids_crc32 == zlib.crc32(want[p.doc_id][p.start:p.start + p.length].tobytes())
        done[p.doc_id] += p.length
    assert done == {i: len(ids) for i, ids in want.items()}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled[p.sequence_id]
        filled[p.sequence_id] += p.length
    assert max(filled.values()) <= 2048 and sum(filled.values()) / (2048 * len(filled)) > 0.93


def test_windows_cost_as_little_as_any(spark):
    rng = np.random.default_rng(1)
    for _ in range(50):
        ends = np.cumsum(rng.integers(1, 9, 12))
        penalty = rng.integers(0, 6, 12)
        cost = [0] + [None] * 12
        at = [0, *ends.tolist()]
        for j in range(1, 13):
            cost[j] = penalty[j - 1] + min(cost[i] + 10 - (at[j] - at[i]) for i in range(j) if at[j] - at[i] <= 10)
        cuts = packing.cut_windows(ends, penalty, 10)
        starts = [0, *(at[c + 1] for c in cuts)]
        assert sum(penalty[c] for c in cuts) + sum(10 - (b - a) for a, b in zip(starts, starts[1:])) == cost[-1]


@pytest.mark.parametrize("shard_rows", [40, 10_000])
def test_nearest_vectors_match_brute_force(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(topk, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(topk, "LEAF", 8)
    vectors = np.random.default_rng(2).integers(-9, 9, (300, 4))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows, "id long, vector array<long>")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in topk.top_k(frame, frame.where("id % 20 = 0"), 5).collect()}
    for query in range(0, 300, 20):
        scores = sorted((-int(v @ vectors[query]), i) for i, v in enumerate(vectors) if i != query)[:5]
        assert [found[query, k + 1] for k in range(5)] == [(i, -s) for s, i in scores]


def test_page_text_leaves_the_frame_out(spark):
    # Made-up pages of one host without a marked article: the frame is what they share.
    frame = "<html><head><title>t</title></head><body><nav>menu</nav><div>Site of hills</div>{}<div class='ad'>buy</div><footer>end</footer></body>"
    pages = [(i, "http://a.example/x", frame.format(f"<p>Tea &amp; cake\n {i}</p><script>x('</p>')</script><p>two<b>fold</b></p>")) for i in range(5)]
    pages += [(10, "http://b.example/", "<article><h1>Head</h1><p>Body<br>text</article><div class=comments>nice</div>"), (11, None, None), (12, "u", "")]
    out = {r.page_id: r for r in extraction.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert out[3].text == "Tea & cake 3 twofold"
    assert out[10].text == "Head Body text" and out[11].text == out[12].text == "" and out[10].n_chars == 14


def texts_of(spark, pages):
    rows = [(i, "http://a.example/", page) for i, page in enumerate(pages)]
    found = extraction.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


@pytest.mark.parametrize("around", [
    "<div class='has-sidebar'>{}</div>", "<div class='content-sidebar-wrap'>{}</div>", "<div class='sidebar'>{}</div>",
    "<form action='/'>{}</form>", "<aside>{}</aside>"])
def test_elements_around_an_article_do_not_hide_it(spark, around):
    article = "<article><div class='entry-header'><h1>Head</h1></div><p>Body text.</p></article>"
    assert texts_of(spark, [around.format(article)]) == ["Head Body text."]


def test_a_form_around_the_page_does_not_hide_it(spark):
    assert texts_of(spark, ["<form action='/'><div><h1>Head</h1><p>Body text.</p></div></form>"]) == ["Head Body text."]


def test_copies_of_an_article_keep_their_text(spark):
    # Made-up pages: most are copies, some with another date.
    page = "<body><div>Site</div><div>{} May</div><div><p>{} about tea.</p><p>All the same.</p></div></body>"
    pages = [page.format(1, "Long story")] * 6 + [page.format(i, "Long story") for i in range(2, 6)] + [page.format(9, "Other story")]
    assert texts_of(spark, pages) == ["Long story about tea. All the same."] * 10 + ["Other story about tea. All the same."]


def test_frame_text_that_varies_is_left_out(spark):
    # Made-up pages in plain elements: a date, an author and a list of links differ on every page.
    page = ("<body><div>{0} May</div><div>By Writer {0}</div><div><h1>Title {0}</h1></div><div><p>Story {0} is long enough.</p>"
            "<p>It ends.</p></div><div><a href='/'>Story {0} of another day</a> <a href='/'>More</a></div></body>")
    assert texts_of(spark, [page.format(i) for i in range(4)]) == [f"Title {i} Story {i} is long enough. It ends." for i in range(4)]


@pytest.mark.parametrize("part", [
    "<p class='ad'>Buy now.</p>", "<form action='/'><h3>Sign up</h3><p>Your name.</p><input></form>",
    "<div class='notice'><h3>Notice</h3><p>We moved.</p></div>", "<div class=comments><h2>12 comments</h2><p>{}</p></div>".format("So nice. " * 40)])
def test_parts_inside_an_article_that_are_not_its_text(spark, part):
    # Made-up page, the only one of its host.
    assert texts_of(spark, [f"<article><h1>Head</h1><p>Body text.</p>{part}<p>It ends.</p></article>"]) == ["Head Body text. It ends."]


def test_quotes_inside_unquoted_values_and_tags_without_end(spark):
    pages = ["<article><p title=it's>Body text.</p><p>It's here.</p></article>", "<article><p>Body text.</p><p title='cut"]
    assert texts_of(spark, pages) == ["Body text. It's here.", "Body text."]
    for piece in ("<p title='a\" ", "<p a=\"", "<a ", "<p a='>", "<script "):
        started = time.perf_counter()
        extraction.blocks(piece * 50_000)
        assert time.perf_counter() - started < 5


def test_extra_columns_of_any_name(spark):
    page = spark.createDataFrame([(1, "u", "<p>Text.</p>", 2, 3)], "page_id long, url string, html string, frame int, host int")
    assert [r.text for r in extraction.main_text(page).collect()] == ["Text."]
