"""Tokenizing, packing, extraction, quality, toxicity and URL lists on small made-up inputs."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gambit.llm import word_tokens
from gambit.llm.byte_pair_encoding import SPLIT_PATTERN, decode_documents, encode_documents
from gambit.llm.graded_quality import fit_grades, grade_documents
from gambit.llm.main_text import extract_main_text, fit_weights, main_text
from gambit.llm.merge_replay import parse_ranks
from gambit.llm.packing import pack_documents, pack_histogram
from gambit.llm.quality_rules import judge_quality, text_statistics
from gambit.llm.text_batches import SLICE_BYTES, text_slices
from gambit.llm.toxicity import fit_toxicity, score_toxicity
from gambit.llm.url_lists import filter_urls

ODD_TEXTS = [
    None, "", "  ", " a  b   c \n\n d", "it's\t\n", "é̸ H̱ 日本 İ", "<|endoftext|> x", "aaaaaaaaaaaaa", "x\x1cy 1.5, 22.", "a , b.c., D.",
    "word " * 9000, "   lead", "tail   ",
]


def _texts(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def _tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_byte_pairs_equal_the_library_and_decode_to_the_text(spark):
    tiktoken = pytest.importorskip("tiktoken")
    path = _tokenizer_file("byte_bpe_multi_50k.tiktoken")
    with open(path, encoding="ascii") as f:
        reference = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=parse_ranks(f.read()), special_tokens={})
    for r in decode_documents(encode_documents(_texts(spark, ODD_TEXTS), path), path).collect():
        text = ODD_TEXTS[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == reference.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()


def test_memory_freed_between_slices_returns_to_the_system():
    def resident():
        with open("/proc/self/statm", encoding="ascii") as f:
            return int(f.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    batch = pa.RecordBatch.from_arrays([pa.array(["x" * SLICE_BYTES] * 2)], ["text"])
    before, held = resident(), []
    for _ in text_slices(iter([batch])):
        blocks = [np.ones(8000) for _ in range(2000)]  # 128 MB
        held.append(blocks[-1])  # what lies below it stays with the allocator unless released
        del blocks
    assert resident() - before < 64 << 20


def test_histogram_patterns_use_every_piece_once():
    counts = Counter(random.Random(2).choices(range(1, 101), k=5000))
    patterns = pack_histogram(counts, 100)
    used = Counter()
    for pattern, n in patterns:
        assert sum(pattern) <= 100
        for length in pattern:
            used[length] += n
    assert used == counts
    assert sum(k * n for k, n in counts.items()) > 0.97 * 100 * sum(n for _, n in patterns)


def test_packed_pieces_hold_each_token_once(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = _tokenizer_file("word_bpe_49k.json")
    reference = tokenizers.Tokenizer.from_file(path)
    reference.encode_special_tokens = True
    rows = pack_documents(_texts(spark, ODD_TEXTS), path, end_id=2, capacity=4096).collect()
    for i, text in enumerate(ODD_TEXTS):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.tokens for r in pieces), "<u4").tolist()
        assert ids == [*reference.encode(text or "", add_special_tokens=False).ids, 2]
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 4096
    assert pack_documents(_texts(spark, []), path, end_id=2).count() == 0


def _word_tokenizer_and_library(**settings):
    tokenizers = pytest.importorskip("tokenizers")
    with open(_tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    library = tokenizers.Tokenizer.from_str(definition)
    library.encode_special_tokens = True
    return word_tokens.WordTokenizer(definition, **settings), library


def _assert_same_ids(tokenizer, library, texts):
    ids, offsets = tokenizer.tokenize(pa.array(texts))
    found = [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    assert found == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_letters_have_the_tokens_of_the_library_wherever_they_stand():
    tokenizer, library = _word_tokenizer_and_library()
    letters = [chr(c) for c in [*range(1, 0x3100), *range(0xF900, 0xFFFE)]]
    _assert_same_ids(tokenizer, library, [text for c in letters for text in (f"{c}.", f"A{c}b, {c}{c}")])


@pytest.mark.parametrize(("remembered_bytes", "times"), [(1 << 20, 1), (0, 2)])
def test_words_of_earlier_texts_are_encoded_again_only_if_forgotten(monkeypatch, remembered_bytes, times):
    encoded = Counter()
    for name in ("_encode_plain", "_encode_words"):
        def counting(definition, words, encode=getattr(word_tokens, name)):
            encoded.update(words)
            return encode(definition, words)

        monkeypatch.setattr(word_tokens, name, counting)
    tokenizer, library = _word_tokenizer_and_library(remembered_bytes=remembered_bytes)
    _assert_same_ids(tokenizer, library, ["The horse, it's über 12.", "", "a horse."])
    _assert_same_ids(tokenizer, library, ["It's the über horse", "new. 12."])
    assert encoded["horse"] == encoded["über"] == encoded["it's"] == encoded["12."] == times
    assert encoded["new"] == 1


PAGE = """<html><head><title>T</title><script>var t="<p>no</p>";</script></head><body><header><a href="/">Home</a></header>
<ul class="menu"><li><a>One</a></li></ul>{open}<h1>Big &amp; small</h1><p>Some <b>bo</b>ld
  words.<p>More &lt;words&gt; here.<form>Your mail</form><div class="ad">Buy this</div><p>End.</p>{close}
<div id="comments"><p>I liked this a lot, thank you</p></div><footer>All rights reserved</footer></body></html>"""
EXPECTED = "Big & small\nSome bold words.\nMore <words> here.\nEnd."


@pytest.mark.parametrize("tags", [("<article>", "</article>"), ("<div>", "</div>"), ("", "")])
def test_main_text_without_what_surrounds_it(tags):
    assert main_text(PAGE.format(open=tags[0], close=tags[1]), {}) == EXPECTED


@pytest.mark.parametrize(
    "tags",
    [
        ('<article class="post comments-open">', "</article>"), ('<main class="with-sidebar">', "</main>"),
        ('<div class="with-sidebar">', "</div>"), ('<div class="has-ads"><div id="no-comments">', "</div></div>"),
        ('<div class="with-sidebar"><article>', '</article><div class="sidebar">Other posts</div></div>'),
    ],
)
def test_labels_of_wrappers_do_not_cost_the_text(tags):
    assert main_text(PAGE.format(open=tags[0], close=tags[1]), {}) == EXPECTED


@pytest.mark.parametrize("tags", [('<body class="one-sidebar">', "</body>"), ('<body><form id="page">', "</form></body>")])
def test_labels_around_the_whole_page_do_not_cost_the_text(tags):
    page = PAGE.format(open="<div>", close="</div>").replace("<form>Your mail</form>", "")
    assert main_text(page.replace("<body>", tags[0]).replace("</body>", tags[1]), {}) == EXPECTED


def test_other_matter_stays_out_and_does_not_split_the_text():
    comments = '<div id="comments">' + '<article class="comment">So true, all of it</article>' * 9 + "</div>"
    page = f"<nav>Home</nav><article><p>{'One ' * 30}<aside>{'Buy ' * 90}</aside><p>{'Two ' * 30}</article>{comments}"
    assert main_text(page, {}).split() == ["One"] * 30 + ["Two"] * 30
    menu = '<div class="main-menu">Home News</div><p>The text of the page is here.</p>'
    assert main_text(menu, {}) == "The text of the page is here."


@pytest.mark.parametrize(
    "page",
    [
        '<nav id="top"><a>Home</a> <a>News</a></nav>', "<nav>Home News</nav><footer>All rights reserved</footer>",
        '<ul class="menu"><li>Home<li>News</ul>', '<div id="comments"><p>I liked this a lot</p><p>So did I</p></div>',
        "<header><h1>A site</h1></header><aside>Other posts</aside>",
    ],
)
def test_pages_with_other_matter_only_have_no_text(page):
    assert main_text(f"<html><body>{page}</body></html>", {}) == ""


def test_equal_boxes_are_weighed_together():
    posts = [f"Post {k} has these words and some more." for k in range(4)]
    page = "<nav>Home</nav>" + "".join(f'<div class="share-post"><p>{p}</p></div>' for p in posts) + "<footer>End</footer>"
    assert main_text(page, {}) == "\n".join(posts)


def test_learned_weights_win_a_known_label_back():
    page = '<p>A first part of six words.</p><div class="related">And a second one.</div>'
    assert main_text(page, {}) == "A first part of six words."
    assert main_text(page, {"related": 3.0}) == "A first part of six words.\nAnd a second one."


def test_weights_come_from_labelled_pages(spark):
    page = PAGE.format(open="<article>", close="</article>").replace('class="menu"', 'class="zone"')
    pages = spark.createDataFrame([(i, page, "old") for i in range(6)] + [(7, None, "old"), (8, "", "old")], "page_id long, html string, text string")
    weights = fit_weights(pages)
    assert weights["zone"] < -1 and weights["<p"] < 0.5
    texts = {r.page_id: r.text for r in extract_main_text(pages, weights).collect()}
    assert texts == dict.fromkeys(range(6), EXPECTED) | {7: "", 8: ""}


def test_text_statistics_by_hand(spark):
    texts = [None, " \n ", "a b c", "a b c a b c d", "x\nx\n \n \nx y\n#a$", "q q q q"]
    rows = text_statistics(_texts(spark, texts)).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in rows] == [
        (0, 0, 0, 0, 0), (0, 0, 0, 0, 0), (3, 3, 0, 0, 0), (7, 7, 0, 0, 6), (5, 7, 2, 1, 0), (4, 4, 0, 0, 4),
    ]


def test_outliers_go_and_ordinary_texts_stay(spark):
    draw = random.Random(4)
    vocabulary = ["".join(draw.choices("aeinorst", k=draw.randint(2, 8))) for _ in range(3000)]
    clean = [" ".join(draw.choices(vocabulary, k=draw.randint(60, 400))) for _ in range(300)]
    junk = [" ".join(w + "###" for w in draw.choices(vocabulary, k=100)) for _ in range(40)]
    rows = [(i, t, None if i % 7 == 0 else "en", "s") for i, t in enumerate([*clean, *junk, "too short", None])]
    found = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert {r.doc_id for r in found if r.kept} == set(range(300))
    assert {r.doc_id for r in found if r.base_failed} == {340, 341}


def test_repetition_alone_rejects_a_text(spark):
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("aeinorst", k=draw.randint(2, 8))) for _ in range(3000)]

    def text(n_words, n_repeated, lines=1):
        """Made-up words, of which a passage of n_repeated / (lines + 1) words occurs lines + 1 times."""
        passage = " ".join(draw.choices(vocabulary, k=n_repeated // (lines + 1)))
        rest = [" ".join(draw.choices(vocabulary, k=(n_words - n_repeated) // (lines + 1))) for _ in range(lines + 1)]
        return "\n".join(f"{passage}\n{r}" for r in rest)

    clean = [" ".join(draw.choices(vocabulary, k=draw.randint(60, 400))) for _ in range(300)]
    one_line = [text(60, 26), text(100, 26), text(300, 26)]
    repeated = [text(100, 46), text(200, 90), text(400, 180), text(1000, 450), text(300, 120, lines=19)]
    rows = [(i, t, "en", "s") for i, t in enumerate([*clean, *one_line, *repeated])]
    found = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert not any(r.base_failed for r in found)
    assert {r.doc_id for r in found if not r.kept} == set(range(303, 308))


def _labelled(spark, draw):
    """Made-up texts; the toxic ones have one of three made-up slurs in them."""
    words = ["".join(draw.choices("aeinorst", k=5)) for _ in range(500)]
    rows = []
    for i in range(600):
        text = draw.choices(words, k=40)
        if i % 4 == 0:
            text[draw.randrange(40)] = draw.choice(["zlurb", "Grukk,", "vexxo"])
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_toxicity_on_held_out_texts(spark):
    docs = _labelled(spark, random.Random(6))
    weights = fit_toxicity(docs, docs.where("doc_id < 480"))
    assert np.count_nonzero(weights) < 2000
    scored = score_toxicity(docs.union(spark.createDataFrame([(-1, None, 0), (-2, "", 0)], docs.schema)), weights).collect()
    right = [(r.toxicity >= 0.5) == r.toxic for r in scored if r.doc_id >= 480 or r.doc_id < 0]
    assert len(right) == 122 and np.mean(right) > 0.95
    assert not fit_toxicity(docs, docs.limit(0)).any()


def test_grades_rise_with_the_rating(spark):
    docs = _labelled(spark, random.Random(8)).select(
        "doc_id", F.when(F.col("doc_id") % 3 == 0, F.regexp_replace("text", " ", "### ")).otherwise(F.col("text")).alias("text"),
        F.when(F.col("doc_id") % 3 == 0, 0).otherwise(2 - F.col("toxic")).alias("grade"),
    )
    model = fit_grades(docs, docs.where("doc_id < 480"), n_grades=3)
    assert model.thresholds[0] <= model.thresholds[1]
    graded = grade_documents(docs.where("doc_id >= 480"), model)
    means = dict(graded.groupBy("grade").agg(F.avg("expected_grade")).collect())
    assert means[0] < means[1] < means[2]
    assert graded.where("(tail_probability >= 0.5) <> (grade >= 1)").count() <= 3


def test_lists_hold_as_of_the_fetch(spark):
    day = "2024-01-{:02d}".format
    entries = spark.createDataFrame(
        [("bad", "Spam.example", True, day(5)), ("bad", "spam.example", False, day(10)), ("bad", "spam.example", True, day(20)),
         ("paths", "http://ok.example/shop/", True, day(1)), ("bad", None, True, day(1)), ("bad", "gone.example", False, day(1))],
        "list_name string, target string, listed boolean, changed_at string",
    ).withColumn("changed_at", F.to_timestamp("changed_at"))
    asked = [
        ("http://a.spam.example/x?q#f", 4, []), ("http://a.spam.example/x?q#f", 5, ["bad"]), ("https://user@SPAM.example:80", 10, []),
        ("//spam.example/", 25, ["bad"]), ("http://notspam.example/", 25, []), ("http://ok.example/shop/1", 2, ["paths"]),
        ("http://ok.example/shopping", 2, []), (None, 2, []), ("", 2, []), ("http://gone.example", 3, []),
    ]
    captures = spark.createDataFrame([(i, u, day(d), "old") for i, (u, d, _) in enumerate(asked)], "id int, url string, fetched_at string, lists string")
    found = filter_urls(captures.withColumn("fetched_at", F.to_timestamp("fetched_at")), entries).orderBy("id").collect()
    assert [r.lists for r in found] == [expected for _, _, expected in asked]


def test_quality_leaves_other_columns_as_they_are(spark):
    names = ["scale", "source_group", "large_source", "source_name", "symbols", "lang_group", "count", "a.b", "_text"]
    texts = spark.range(130).selectExpr("id AS doc_id", "repeat(concat('word', id, ' and so on '), 1) AS one", "'en' AS lang", "'web' AS source")
    texts = texts.withColumn("text", F.expr("array_join(transform(sequence(1, 60), i -> concat('w', i * (doc_id + 7))), ' ')")).drop("one")
    for name in [*names, "kept", "distance"]:
        texts = texts.withColumn(name, F.concat(F.lit(name), F.col("doc_id")))
    judged = judge_quality(texts)
    assert sorted(judged.columns) == sorted({*texts.columns, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"} - {"text"})
    rows = judged.collect()
    assert len(rows) == 130
    assert all(r[name] == f"{name}{r.doc_id}" for r in rows for name in names)
    assert {type(r.kept) for r in rows} == {bool}
    assert judge_quality(texts.limit(0)).count() == 0
