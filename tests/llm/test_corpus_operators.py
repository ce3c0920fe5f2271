"""Corpus operators against brute-force versions and exact round trips, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from statharmony.llm import (balanced_shards, bin_completion, chat_format, contamination, fm_index, packing, page_text, prefix_counts,
                             simhash_links, token_files, toxicity, vector_links)
from statharmony.llm.batches import tokenizer_file

TEXTS = [None, "", " ", "\n", "one", "Two  words", "a. b, c! d", "a\n\nb \n c", "The cat sat on the mat.\nThe cat sat.", "x" * 3000,
         "word " * 2500, "<|endoftext|> </s>", "née Ünsal 漢字 🎉", "a\xa0b\tc", "The cat sat on the mat.\nThe cat sat.", "don't"]


@pytest.fixture(scope="module", autouse=True)
def vocabularies():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "kept", 1) for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, shard string, n_tokens int")


def test_prefix_counts_equal_the_library(docs):
    import sentencepiece

    model = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    for r in prefix_counts.add_prefix_counts(docs, model, 4).collect():
        text = TEXTS[r.doc_id] or ""
        assert r.n_tokens == len(library.encode(text)) and r["shard"] == "kept"
        counts = [len(library.encode(text[:k])) for k in range(min(len(text), 40) + 1)]
        assert [prefix_counts.tokens_at(r.prefix_steps, k) for k in range(len(counts))] == counts
        if len(text) <= 40:
            assert r.fitting_chars == (len(text) if counts[-1] <= 4 else max(k for k, n in enumerate(counts) if n <= 4))


def library_ids(name, end_id):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, end_id] for t in TEXTS]


def test_packed_pieces_give_back_every_document(docs):
    expected = library_ids("byte_bpe_50k.json", 2)
    packed = packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), 2, 64)
    rows = sorted(packed.collect(), key=lambda r: (r.doc_id, r.piece))
    for k, ids in enumerate(expected):
        own = [r for r in rows if r.doc_id == k]
        assert b"".join(r.ids for r in own) == np.array(ids, "<u4").tobytes()
        assert len(own) == -(-len(ids) // 64) and all(r.length == 64 for r in own[1:])
    filled = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert filled.get(r.sequence_id, 0) == r.offset
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 64
    joined = {r.sequence_id: len(r.ids) // 4 for r in packing.sequences(packed).collect()}
    assert sorted(joined.values()) == sorted(filled.values())


def test_packing_of_known_optimum():
    counts = np.zeros(101, int)
    counts[[60, 40, 50, 30, 20]] = [3, 3, 4, 2, 2]
    assert bin_completion.n_bins(bin_completion.pack(counts, 100)) == 6
    assert bin_completion.pack(np.zeros(101, int), 100) == []


def test_token_files_round_trip(spark, docs, tmp_path):
    expected = library_ids("word_bpe_49k.json", 1)
    folder = str(tmp_path / "ids")
    token_files.write_token_files(docs, folder, tokenizer_file("word_bpe_49k.json"), 1)
    rows = sorted(token_files.read_token_files(spark, folder).collect())
    assert [list(r.ids) for r in rows] == expected
    assert all(b.start == a.start + len(a.ids) for a, b in pairwise(rows)) and rows[0].start == 0
    digests = token_files.add_checksum(token_files.read_token_files(spark, folder)).collect()
    assert {r.doc_id: r.ids_crc32 for r in digests} == {k: zlib.crc32(np.array(x, "<u4").tobytes()) for k, x in enumerate(expected)}
    assert [list(r.ids) for r in token_files.find_documents(spark, folder, [4]).collect()] == [expected[4]]


def test_shards_are_near_equal_and_gapless(spark):
    rows = [(k, "same text" if k % 3 == 0 else "t" * (k % 50)) for k in range(3000)] + [(-1, None), (-1, None)]
    got = balanced_shards.add_shards(spark.createDataFrame(rows, "doc_id long, text string"), 4).collect()
    assert len(got) == len(rows)
    sizes = [sum(r["size"] for r in got if r["shard"] == s) for s in range(4)]
    assert max(sizes) - min(sizes) < 0.02 * sum(sizes)
    for s in range(4):
        slots = sorted(r["slot"] for r in got if r["shard"] == s)
        assert slots == list(range(len(slots)))


def test_fingerprints_and_groups_equal_brute_force(docs):
    def slow(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    assert [simhash_links.fingerprint(t, 3) for t in TEXTS] == [slow(t) for t in TEXTS]
    marked = simhash_links.add_fingerprint(docs, 3)
    groups = {r.doc_id: r.component_id for r in marked.join(simhash_links.near_copies(marked, 2), "simhash").collect()}
    assert groups[0] == groups[1] == groups[2] == 0 and groups[14] == 8 and groups[4] == 4


def test_bit_planes_find_all_close_pairs():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 62, 20, dtype=np.uint64)
    values = np.concatenate([base[k] ^ (np.uint64(1) << rng.integers(0, 64, 12, dtype=np.uint64)) for k in range(20)])
    left, right = simhash_links.close_pairs(values, np.zeros(len(values), int), 2)
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 2
    assert sorted(zip(left, right)) == sorted((i, j) for i, j in zip(*np.nonzero(near)) if j < i)


def test_phrase_index_finds_every_place():
    rng = np.random.default_rng(2)
    text = rng.integers(1, 6, 500)
    phrases = np.array([text[k:k + 3] for k in range(100)])
    phrases[phrases == fm_index.GAP] = 2
    index = fm_index.PhraseIndex(text, 6)
    for phrase, low, high in zip(phrases, *index.search(phrases, np.full(100, 3))):
        places = [k for k in range(498) if (text[k:k + 3] == phrase).all()]
        assert sorted(index.locate(np.arange(low, high))) == places


def test_passages_are_found_and_cut(spark):
    docs = spark.createDataFrame([(1, "Before it, ONE two-three four! After."), (2, "one two four"), (3, None), (4, "only short")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "one two three four"), (8, "short"), (9, None), (None, "two four")], "item_id long, text string")
    found = contamination.add_passages(docs, items, 3)
    rows = {r.doc_id: r for r in found.collect()}
    assert [tuple(s) for s in rows[1].spans] == [(2, 4)] and rows[1].item_ids == ["7"] and rows[1].n_words == 7
    assert rows[2].item_ids == [] and [tuple(s) for s in rows[2].spans] == [(1, 2)] and rows[3].n_words == 0 and rows[4].item_ids == ["8"]
    cut = {r.doc_id: r.text for r in contamination.remove_passages(found).collect()}
    assert cut == {1: "Before it, ! After.", 2: "one ", 3: None, 4: "only "}


def test_chats_read_back(spark):
    # made-up turns, some of which hold the strings that mark turns
    turns = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", r"<\/s> </s"), (1, None, None, None), (2, 5, "assistant", ""), (2, 5, "assistant", "b")]
    chats = chat_format.format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = {r.conv_id: r for r in chat_format.chat_digests(chats).collect()}
    digest = lambda *texts: hashlib.sha256("".join(texts).encode()).hexdigest()
    assert rows[1].turns_sha256 == digest("\n\n", "user\n</s>[INST] ok [/INST]\n", "assistant\n<\\/s> </s\n")
    assert (rows[1].loss_chars, rows[1].loss_sha256) == (9, digest(r"<\/s> </s")) and rows[2].n_turns == 2 and rows[2].loss_chars == 1


def test_turn_marks_inside_texts_are_escaped(spark):
    # made-up turns that hold turn marks but would read back unescaped, too
    turns = [(1, 0, "user", "[INST] ok [/INST]"), (1, 1, "assistant", "[INST] no")]
    chats = chat_format.format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    formatted = chats.first().formatted
    assert (formatted.count("[INST]"), formatted.count("[/INST]"), formatted.count("</s>")) == (2, 2, 2)
    read = chats.select(chat_format.parse(F.col("formatted")).alias("turns")).first().turns
    assert [tuple(t) for t in read] == [t[2:] for t in turns]


def test_toxic_words_are_learnt(spark):
    rng = np.random.default_rng(3)
    words = [f"w{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(300)]  # made-up words; "zzbad" marks the toxic texts
    rows = [(k, " ".join([*rng.choice(words, 30), *["zzbad"] * (k % 4 == 0), *rng.choice(words, 30)]), int(k % 4 == 0)) for k in range(800)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(frame.filter("doc_id < 600"))
    test = toxicity.add_scores(frame.filter("doc_id >= 600"), model).collect()
    assert np.mean([(r.score >= 0.3) == bool(r.toxic) for r in test]) > 0.95
    assert all(0 <= s <= 1 for s in model.scores([None, "", "unseen"]))
    assert toxicity.train(frame.filter("doc_id < 0")).scores(["a b"])[0] <= 1


def test_every_word_before_counts(spark):
    text = " ".join(f"{chr(97 + k % 26)}{chr(97 + k // 26 % 26)}{chr(97 + k // 676)} the" for k in range(5000))  # made-up words
    pairs = toxicity.count_pairs(spark.createDataFrame([(text, 1)], "text string, toxic int"), "text", "toxic")
    assert pairs.groupBy("word").count().agg(F.max("count")).first()[0] == 5000


def test_rare_words_and_all_training_texts_are_in_the_model(spark, monkeypatch):
    # made-up counts: in 50 million toxic pairs, word 7 was seen behind 200 different words, word 8 only behind two
    monkeypatch.setattr(toxicity, "WORDS_AT_A_TIME", 1)
    counts = spark.createDataFrame([(-5, 50_000_000, 50_000_000, 90_000_000), (7, 200, 0, 200), (8, 2, 0, 2)], "word long, t1 long, t0 long, t long")
    words, ratios = toxicity.learn(counts, "t1", "t0", "t").tables()
    assert words.tolist() == [-5, 7] and ratios[1] > 3
    texts = spark.createDataFrame([(f"{chr(97 + k)}x bad", 1) for k in range(26)], "text string, toxic int")  # made-up texts
    seen = toxicity.count_words(toxicity.count_pairs(texts, "text", "toxic")).agg(F.max("t1"), F.max("all1")).first()
    assert seen[0] < 26 and seen[1] == 26


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((30, 16))
    vectors = np.concatenate([base + 0.08 * rng.standard_normal(base.shape) for _ in range(4)])
    rows = [(k, [float(x) for x in v], k % 2) for k, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, rows[0][1], None), (904, [None] * 16, 0)]
    got = {r.vec_id: r for r in vector_links.add_links(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int"), 0.93).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.arange(120)[:, None] % 2 == np.arange(120)[None, :] % 2)
    assert [got[k].n_links for k in range(120)] == (near.sum(axis=1) - 1).tolist()
    assert all(got[k].n_links == 0 and got[k].component_id == k for k in range(900, 905))


def test_vector_links_across_buckets_and_pieces(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((500, 32))
    near = base[:200] + rng.uniform(0.05, 0.35, (200, 1)) * rng.standard_normal((200, 32))
    crowd = base[0] + 0.05 * rng.standard_normal((150, 32))
    vectors = np.concatenate([base, near, crowd, base[[1] * 300], 2 * base[:20]])
    table = spark.createDataFrame([(k, v.tolist(), 1) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in vector_links.add_links(table, 0.93, bucket=16, piece=64).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.93 - 1e-12).sum(axis=1) - 1
    found = np.array([got[k].n_links for k in range(len(vectors))])
    assert len(got) == len(vectors) and (found <= links).all() and found.sum() >= 0.99 * links.sum()
    assert got[870].component_id == 1 and got[870].n_links >= 300


def test_vector_links_of_an_empty_table(spark):
    assert vector_links.add_links(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"), 0.93).isEmpty()


def test_page_text_keeps_the_article(spark):
    page = "<nav>menu</nav><div class='x/y'>Site slogan</div><div><h1>T{0} &amp; more</h1><p>One{0}<br>two<p>Three <b>b{0}</b></div><footer>f</footer>"
    rows = [(k, "http://h.example/a", page.format(k)) for k in range(10)] + [(98, None, None), (99, "http://h.example/b", "")]
    got = {r.page_id: r.text for r in page_text.add_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "T3 & more\n\nOne3 two\n\nThree b3" and got[98] == got[99] == ""


def test_copies_of_a_page_are_no_template(spark):
    # made-up pages: one post under ten addresses, and other posts of the site
    post = "<div class='post-{0}'><p>Post {0}</p></div>"
    rows = [(k, f"http://h.example/a?utm={k}", post.format(123)) for k in range(10)] + [(k, f"http://h.example/{k}", post.format(k)) for k in range(10, 20)]
    got = {r.page_id: r.text for r in page_text.add_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {k: f"Post {123 if k < 10 else k}" for k in range(20)}


def test_large_sites_are_joined_in_parts(spark):
    pages = spark.range(4000).select("id", F.when(F.col("id") % 2 == 0, "large").otherwise(F.col("id").cast("string")).alias("site"))
    templates = spark.createDataFrame([("large", [5]), ("1", [6])], "site string, templates array<long>")
    joined = page_text.join_templates(pages, templates).collect()
    assert sorted((r.id, r.templates) for r in joined) == [(k, [5] if k % 2 == 0 else [6] if k == 1 else None) for k in range(4000)]
    assert max(Counter((r.site, r.part) for r in joined).values()) < 40


def test_page_text_does_not_go_by_names_alone():
    # made-up pages
    text = lambda html: [b["text"] for b in page_text.read_page(html)["blocks"]]
    assert text('<div class="elementor-widget-text-editor"><p>One</p></div><div class="widget">Ad</div><p>Two</p>') == ["One", "Two"]
    assert text('<div class="has-sidebar"><article><h2 id="related">Related work</h2><p>One</p></article></div>') == ["Related work", "One"]
    assert text('<div class="widget"><p>Most of the text</p></div><p>Rest</p>') == ["Most of the text", "Rest"]
    assert text('<div class="search"><article>A</article></div><p>Longer than that</p>') == ["A", "Longer than that"]
    assert text('<p>One <span class="ad">Buy</span> two</p><div class="related"><p>More</p></div>') == ["One two"]


def test_empty_tables(spark, docs):
    none = docs.filter("doc_id < 0")
    assert packing.pack_documents(none, tokenizer_file("byte_bpe_50k.json"), 2, 64).count() == 0
    assert balanced_shards.add_shards(none, 4).count() == 0
    marked = simhash_links.add_fingerprint(none, 3)
    assert simhash_links.near_copies(marked, 2).count() == 0
    assert chat_format.format_chats(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
    assert contamination.add_passages(docs, docs.select(F.col("doc_id").alias("item_id"), "text").filter("item_id < 0"), 3).filter("size(spans) > 0").count() == 0
