"""Each corpus operator against a plain version in Python, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm import (exact_dedup, html_text, language_model, mixing, near_dedup, packing, quality, queries, repeats,
                          sharding, token_counts)
from tillroll.llm.suffixes import repeated_starts, suffix_array

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_no_rows_in_no_rows_out(empty):
    found = [exact_dedup.exact_copies(empty), near_dedup.near_copies(empty), quality.judge_quality(empty),
             repeats.remove_repeats(empty), language_model.score_texts(empty), packing.pack_documents(empty, TOKENIZER),
             sharding.metadata_shards(empty), mixing.mix_sources(empty), token_counts.count_tokens(empty, {"a": -1.0})]
    assert [f.count() for f in found] == [0] * len(found)


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda c: F.length(c) % 3], ids=["sha256", "colliding"])
def test_exact_copies(docs, texts, digest):
    groups: dict[str, list[int]] = {}
    for i, t in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append(i)
    want = {i: (min(g, key=lambda j: (-len(texts[j] or ""), j)), len(g)) for g in groups.values() for i in g}
    got = {r.doc_id: (r.keep_id, r.group_size) for r in exact_dedup.exact_copies(docs, digest=digest).collect()}
    assert got == want


def test_near_copies(docs, texts):
    def shingles(t):
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        return {tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set()
    sets = [shingles(t) for t in texts]
    part = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                part = [min(part[i], part[j]) if p in (part[i], part[j]) else p for p in part]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_copies(docs, 3, 85).collect()}
    assert got == {i: (len(s), part[i]) for i, s in enumerate(sets)}


def test_suffix_array_and_repeats(docs, texts):
    text = np.frombuffer(b"abracadabra" * 3 + b"aaaa", "u1")
    assert suffix_array(text, 60).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tobytes())
    assert repeated_starts([b"xabcabc", b"abc"], 3).nonzero()[0].tolist() == [4, 8]
    seen, want = set(), {}
    for i, t in enumerate(texts):
        b = (t or "").encode()
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - 99):
            if b[k:k + 100] in seen:
                gone[k:k + 100] = True
            seen.add(b[k:k + 100])
        want[i] = (bytes(np.frombuffer(b, "u1")[~gone]), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()))
    for blocks in (200_000, 2):
        got = {r.doc_id: (bytes(r.text), r.n_removed, r.n_spans) for r in repeats.remove_repeats(docs, largest_block=blocks).collect()}
        assert got == want


def test_quality(docs, texts):
    got = {r.doc_id: r for r in quality.judge_quality(docs).collect()}
    assert set(got) == set(range(len(texts)))
    for i, t in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        windows = Counter(zip(w, w[1:], w[2:]))
        covered = {k + d for k, x in enumerate(zip(w, w[1:], w[2:])) if windows[x] > 1 for d in range(3)}
        assert (got[i].n_words, got[i].n_repeat_words) == (len(w), len(covered))
        assert got[i].base_failed == (len(w) < 50 or 2 * len(covered) > len(w))


def test_quality_rejects_outliers_only(spark):
    from .conftest import words
    rows = [(i, words(i, 100), "en", "s") for i in range(300)]
    rows += [(300 + i, words(i, 100).replace(" ", "%%% "), "en", "s") for i in range(20)]
    got = {r.doc_id for r in quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
           .where("kept").collect()}
    assert got == set(range(300))


def test_language_model(docs, texts):
    rows = {r.doc_id: r for r in language_model.score_texts(docs).collect()}
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", t or "") + ["\n"] for t in texts]
    held = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))]
    seen = Counter(w for t, h in zip(tokens, held) if not h for w in t)
    n = sum(seen.values())
    for i, t in enumerate(tokens):
        base = sum(np.log10((seen[w] + 1) / (n + len(seen) + 1)) for w in t)
        assert (rows[i].held_out, rows[i].n_tokens, rows[i].train_tokens) == (held[i], len(t), n)
        assert rows[i].base_score == pytest.approx(base) and rows[i].score < 0
    # The chances of all words and of an unknown one add up to one in every context.
    draw = np.random.default_rng(1)
    counts = np.bincount(np.repeat(np.arange(5), 10) + 5 * draw.integers(0, 3, 50), minlength=15).astype("u4")
    dishes = language_model.Dishes([[np.arange(3, dtype="u8"), np.full(3, 5), np.arange(5, dtype="u8"), np.tile(np.arange(5), 3), counts]])
    served = np.bincount(dishes.word, dishes.tables)
    shared = language_model.Shared(5, served.sum(), 5, 0.6, 0.4)
    t = language_model.Totals(np.arange(3), np.bincount(dishes.context, dishes.tables), np.bincount(dishes.context, dishes.count),
                              np.arange(5), served, np.full(5, 10), np.ones(5), shared)
    known = np.bincount(dishes.context, dishes.chance(t))
    unknown = (1 + 0.6 * t.tables) * (1 + 0.4 * shared.tables) / 6 / (1 + shared.customers) / (1 + t.customers)
    assert known + unknown == pytest.approx(np.ones(3))


@pytest.mark.parametrize("bucket_chars", [16_000_000, 20_000], ids=["one bucket", "many buckets"])
def test_language_model_tells_every_preceding_word_apart(spark, bucket_chars):
    # Each word is followed by one other only, so a text is hard to guess just where preceding words are mixed up.
    texts = [(i, f"a{i} b{i} " * 20) for i in range(3000)]
    got = language_model.score_texts(spark.createDataFrame(texts, "doc_id long, text string"), bucket_chars=bucket_chars).toPandas()
    learnt = got[~got.held_out]
    n, words = 41 * len(learnt), 2 * len(learnt) + 1
    assert len(got) == 3000 and (got.train_tokens == n).all() and (learnt.n_known == 41).all() and (got.n_known[got.held_out] == 1).all()
    assert learnt.base_score.to_numpy() == pytest.approx(40 * np.log10(21 / (n + words + 1)) + np.log10((len(learnt) + 1) / (n + words + 1)))
    assert learnt.perplexity.median() < 2


def test_language_model_scores_rows_with_one_id_apart(spark):
    rows = [(None, "a b"), (1, "a b"), (1, "a b c"), (1, None)]
    got = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in got) == [(0, 3), (1, 1), (1, 3), (1, 4)]
    assert [r.n_tokens for r in got if r.doc_id is None] == [3]


def test_packing_holds_every_token_once(docs, texts):
    whole = Tokenizer.from_file(TOKENIZER)
    pieces = packing.pack_documents(docs, TOKENIZER, length=256).toPandas()
    for i, t in enumerate(texts):
        ids = np.array([*whole.encode(t or "", add_special_tokens=False).ids, 2], "<u4")
        own = pieces[pieces.doc_id == i].sort_values("start")
        assert own.start.tolist() == [0, *own.length.cumsum().tolist()[:-1]] and own.length.sum() == len(ids)
        assert own.ids_crc32.tolist() == [zlib.crc32(ids[a:a + n].tobytes()) for a, n in zip(own.start, own.length)]
    for _, s in pieces.sort_values("offset").groupby("sequence_id"):
        assert s.offset.tolist() == [0, *s.length.cumsum().tolist()[:-1]] and s.length.sum() <= 256


def test_words_encode_like_whole_texts():
    encode = packing.WordEncoder(TOKENIZER)
    texts = ["it's DON'T re-do a_b foo<|endoftext|> x é .,;: -- abc.'s K.. ab1. 12.5 z a-) b'. c.'d", "", " \x1f a\x85b Ünïted). ",
             "Words words. WORDS... words"]
    for text, ids in zip(texts, encode(texts)):
        assert ids.tolist() == encode.tokenizer.encode(text, add_special_tokens=False).ids


def test_first_fit_decreasing():
    bins, offsets = packing.first_fit_decreasing(np.array([3, 6, 5, 4, 2]), 10)
    assert bins.tolist() == [1, 0, 1, 0, 1] and offsets.tolist() == [5, 0, 0, 6, 8]


def test_shards_are_even_and_gapless(docs, texts):
    got = sharding.metadata_shards(docs, shards=3).toPandas()
    assert sorted(got.doc_id) == list(range(len(texts)))
    assert got["size"].sum() == sum(len((t or "").encode()) + 16 for t in texts)
    for _, s in got.groupby("shard"):
        assert sorted(s.slot) == list(range(len(s)))


def test_shards_hold_each_row_once(spark, tmp_path):
    texts = ["one", "two", "three", "four", None]
    rows = [(i, t, "en", "s") for i, t in zip([1, 1, None, None, 2], texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.metadata_shards(spark, str(tmp_path)).collect()
    assert sorted((str(r.doc_id), r.text_crc32) for r in got) == sorted((str(i), zlib.crc32((t or "").encode())) for i, t, *_ in rows)
    assert len({(r.shard, r.slot) for r in got}) == len(rows)


def test_mix_reaches_its_targets(spark, docs, texts):
    assert mixing.share_targets({"a": 10, "b": 10, None: 80}, (1, 2, 3), 3) == {"a": 70 / 4, "b": 30.0, None: 52.5}
    rows = [(i, "w " * (1 + i % 7), f"s{i % 3}") for i in range(3000)]
    small = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first = mixing.mix_sources(small, block_rows=50).toPandas()
    for _, s in first.groupby("source"):
        assert abs(s.taken.sum() - s.target.iloc[0]) <= 7
    again = mixing.mix_sources(small.repartition(7), block_rows=50).toPandas()
    assert dict(zip(first.doc_id, first.copies)) == dict(zip(again.doc_id, again.copies))
    assert mixing.mix_sources(docs).where("taken > 3 * size").count() == 0


def test_token_counts_match_the_best_segmentation(docs, texts):
    pieces = {"▁": -3.0, "▁a": -2.0, "ab": -2.5, "a": -3.0, "b": -3.1, "c": -4.0, "abc": -6.0, "▁ab": -4.4}

    def best(word):
        scores = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            n = len(word[end - 1].encode())
            options = [(scores[end - 1][0] - 7.0 * n, scores[end - 1][1] - n)]
            options += [(scores[s][0] + pieces[word[s:end]], scores[s][1] - 1) for s in range(end) if word[s:end] in pieces]
            scores.append(max(options))
        return -scores[-1][1]
    got = {r.doc_id: (r.n_words, r.n_tokens) for r in token_counts.count_tokens(docs.where("doc_id != 30"), pieces).collect()}
    for i in got:
        w = re.findall(r"[^\x20\x09-\x0D]+", texts[i] or "")
        assert got[i] == (len(w), sum(best("▁" + x) for x in w if len(x) < 100) + sum(2 * len(x) + 1 for x in w if len(x) > 99))


def test_main_text(spark):
    # Made-up pages of one site, and odd ones.
    page = ("<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a href=/>Home</a></nav>"
            "<div class='cookie-notice'>We use cookies</div><div class=post-12><h1>Title &amp; more</h1><p>First<br>line <b>bold"
            "</b>.<p>Second &eacute;</div><div id=comments><p>Nice post, thanks a lot to all of you</p></div><footer>(c)</footer>")
    rows = [(i, "http://h.example/1", page) for i in range(5)]
    rows += [(10, None, None), (11, "no address", ""), (12, "http://x.example", "<p>Alone"), (13, "http://h.example/", "<nav>only</nav>")]
    got = {r.page_id: r.text for r in html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: "Title & more\nFirst line bold.\nSecond é" for i in range(5)} | {10: "", 11: "", 12: "Alone", 13: ""}


def extracted(spark, pages):
    rows = [(i, "http://h.example/1", page) for i, page in enumerate(pages)]
    found = html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


def test_few_pages_do_not_speak_for_their_host(spark):
    # Made-up pages: many plain ones and one that is only a heading; then two templates.
    plain = "<body><h1>Title</h1><p>An article of several words."
    assert extracted(spark, [plain] * 30 + ["<body><h1>Alone</h1>"]) == ["Title\nAn article of several words."] * 30 + ["Alone"]
    first = "<div class=post><p>The text of the first template.</div>"
    second = "<div class=post><p>Short.</div><div class=story><p>The far longer text of the second template.</div>"
    assert "far longer text" in extracted(spark, [first] * 30 + [second])[-1]


@pytest.mark.parametrize("page", [
    "<div id=page class=no-sidebar>{}<div id=comments><p>Nice post, thanks a lot to all of you</div></div>",
    "<body><form action=/>{}<input name=q></form>",
    "<div class=has-comments><form><div class=ad>Buy this</div>{}</form></div>",
    "<article>{}</article><form><label>Your name</label></form>"])
def test_named_wrappers_and_sections_stay(page):
    # Made-up pages.
    text = ("<h1>Title</h1><p>An article of several words.</p><h2 id=related-work>Related work</h2><p>None so far."
            "<div class=post><section id=social-history><p>Lived by the sea.</section></div>")
    assert html_text.main_text(page.format(text), []) == (
        "Title\nAn article of several words.\nRelated work\nNone so far.\nLived by the sea.")


@pytest.mark.parametrize("start, end", [
    ("<div class=text><h1>Title</h1><p>Intro</p><div class=body>", "</div></div>"),
    ("<div class=text><h1>Title</h1><p>Intro</p><ul><li>", "</ul></div>"),
    ("<div><h1>Title</h1><p>Intro</p><div class=content>", "</div></div>")])
def test_text_beside_the_best_container_stays(start, end):
    # Made-up pages.
    menu = "<ul><li><a href=/a>Home</a><li><a href=/b>News</a><li><a href=/c>Contact</a></ul>"
    page = f"{menu}{start}{'An article of several words. ' * 5}{end}"
    want = "Title\nIntro\n" + " ".join(["An article of several words."] * 5)
    assert html_text.main_text(page, []) == want
    assert html_text.main_text(page, [(read := html_text.read_page(page)).path(html_text.best_container(read))]) == want


def test_kept_digest_is_of_the_remaining_bytes(docs):
    row = repeats.remove_repeats(docs).where("doc_id = 0").select("text", F.sha2("text", 256).alias("sha")).first()
    assert row.sha == hashlib.sha256(bytes(row.text)).hexdigest()


@pytest.mark.parametrize("page", [
    "<article><header class='entry-header'><h1>Title</h1></header>{}</article>",
    "<main><header><h1>Title</h1></header>{}</main>",
    "<div class='post'><div class='post-header'><h1>Title</h1></div>{}</div>",
    "<div><div class='post-header'><h1>Title</h1></div><div>{}</div></div>"])
def test_titles_in_an_articles_header_stay(page):
    # Made-up page with a site header, a menu and a hidden notice around the article.
    text = "".join(f"<p>Paragraph {i} of the article.</p>" for i in range(6))
    html = ("<body><header class='site-header'><h1>Site</h1><a href=/>Home</a></header>" + page.format(text)
            + "<div style='display: none'>Please enable scripts.</div><footer>Imprint</footer></body>")
    assert html_text.main_text(html, []).split("\n") == ["Title", *(f"Paragraph {i} of the article." for i in range(6))]


def test_badly_nested_pages_take_time_in_proportion():
    # Corrupted on purpose: nothing is closed, and what is closed was never opened.
    html = "".join(f"<div class='c{i}'>text {i}</b></li><li>" for i in range(20_000))
    began = time.process_time()
    assert html_text.main_text(html, []).count("text") == 20_000
    assert time.process_time() - began < 5
