"""Corpus operators against brute force on small texts, odd rows included. All texts are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import itertools
import math
import os
import random
import re

import numpy as np
import pytest
import tiktoken

from depotflow.llm import bpe, chat_format, exact_dedup, html_text, lm_scoring, near_dedup, packing, quality_rules, substring_dedup, url_filter
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Texts with copies, near copies, shared passages, blanks, nulls, a long text, and an id that is null."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("aeioutnrsé", k=draw.randint(1, 7))) for _ in range(400)]
    text = lambda size: " ".join(draw.choices(vocabulary, k=size))
    passage, texts = text(60), [text(draw.randint(1, 300)) for _ in range(40)]
    near = texts[3].split()
    for at in range(0, len(near), 90):
        near[at] = "changed"
    texts += [texts[3], texts[3].replace(" ", " \n\t"), " ".join(near), f"{text(50)} {passage}", f"{passage}\n{text(20)}",
              "", " \n ", None, None, "one", "One", "a " * 500, text(20000), texts[7].upper()]
    return [(at, text, at) for at, text in enumerate(texts)] + [(None, "no id here", 1), (2, texts[2], 2)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, kept long").repartition(5)


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def order(found) -> list[tuple]:
    return sorted((tuple(row) for row in found), key=repr)


def test_exact_duplicates(documents, rows):
    groups = collections.defaultdict(list)
    for doc_id, text, _ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = []
    for text, ids in groups.items():
        keep = min((one for one in ids if one is not None), default=None)
        expected += [(doc_id, keep, len(ids), doc_id == keep, sha(text)) for doc_id in ids]
    assert order(exact_dedup.duplicate_groups(documents).collect()) == order(expected)
    assert exact_dedup.distinct_documents(documents).count() == len(groups)


def test_repeated_passages(documents, rows):
    windows = collections.Counter(tuple(found[at:at + 35]) for _, text, _ in rows for found in [words(text)] for at in range(len(found) - 34))
    expected = []
    for doc_id, text, _ in rows:
        found = words(text)
        gone = {at + more for at in range(len(found) - 34) if windows[tuple(found[at:at + 35])] > 1 for more in range(35)}
        expected.append((doc_id, " ".join(word for at, word in enumerate(found) if at not in gone), len(found), len(gone)))
    cleaned = substring_dedup.remove_repeats(documents).select("document.doc_id", F.col("kept"), "n_words", "n_removed")
    assert order(cleaned.collect()) == order(expected)


def test_near_duplicates(documents, rows):
    sets = []
    for _, text, _ in rows:
        found = [re.sub("[A-Z]", lambda letter: letter[0].lower(), word) for word in words(text)]
        sets.append({tuple(found[at:at + 3]) for at in range(max(1, len(found) - 2))} if found else set())
    group = list(range(len(rows)))
    for (a, one), (b, other) in itertools.combinations(enumerate(sets), 2):
        if one and 100 * len(one & other) >= 85 * len(one | other):
            group = [group[a] if mark == group[b] else mark for mark in group]
    least = {mark: min((rows[at][0] for at in range(len(rows)) if group[at] == mark and rows[at][0] is not None), default=None)
             for mark in set(group)}
    expected = [(row[0], len(sets[at]), least[group[at]], row[0] == least[group[at]]) for at, row in enumerate(rows)]
    found = near_dedup.near_duplicates(documents, length=3, percent=85).drop("text_key")
    assert order(found.collect()) == order(expected)


def test_quality_measures(documents, rows):
    expected = []
    for doc_id, text, _ in rows:
        found, lines = words(text), [line for line in (text or "").split("\n") if words(line)]
        windows = collections.Counter(zip(found, found[1:], found[2:]))
        repeated = {at + more for at in range(len(found) - 2) if windows[tuple(found[at:at + 3])] > 1 for more in range(3)}
        expected.append((doc_id, len(found), sum(map(len, found)), len(lines) - len(set(lines)), len(repeated)))
    judged = quality_rules.judge(documents)
    assert order(judged.select("document.doc_id", "n_words", "word_chars", "n_dup_lines", "n_repeat_words").collect()) == order(expected)
    assert quality_rules.good_documents(documents).count() == judged.where("kept").count() > 0


def test_language_model(documents, rows):
    scored = lm_scoring.score_texts(documents, F.coalesce(F.col("doc_id") % 5 == 2, F.lit(False))).collect()
    texts = [(row, [word.encode().lower() for word in words(row[1])] + [None]) for row in rows]
    counts = collections.Counter(word for row, text in texts if (row[0] or 0) % 5 != 2 for word in text)
    total = sum(counts.values())
    expected = sorted(sum(math.log10((counts[word] + 1) / (total + len(counts) + 1)) for word in text) for _, text in texts)
    assert sorted(row.base_score for row in scored) == pytest.approx(expected)
    assert all(row.score < 0 and row.train_tokens == total for row in scored)


def test_word_order_counts(spark):
    text = "the cat sat on a mat while it rained"
    mixed = " ".join(sorted(text.split()))
    texts = [*((at, text) for at in range(30)), (30, text), (31, mixed)]
    scored = lm_scoring.score_texts(spark.createDataFrame(texts, "doc_id long, text string"), F.col("doc_id") >= 30).collect()
    found = {row.doc_id: row for row in scored}
    assert found[30].n_known == found[31].n_known == 10 and found[30].base_score == pytest.approx(found[31].base_score)
    assert found[30].score > found[31].score + 5


def test_pairs_with_one_customer_are_not_stored(spark):
    texts = spark.createDataFrame([(False, "a b c a b"), (False, "c d"), (True, "c d x y")], "held_out boolean, text string")
    known = [lm_scoring.word_ids(word.encode() + b" \n", np.array([3]))[0][0] for word in "abcdxy"]
    pairs = lm_scoring.word_pairs(texts, spark.sparkContext.broadcast(np.array(known))).collect()
    found = {("abcdxy"[row.context], "abcdxy"[row.word]): row["count"] for row in pairs if row.context >= 0 and row.word >= 0}
    assert found == {("a", "b"): 2, ("c", "d"): 1}


def test_rare_words_and_pairs_score_like_frequent_ones(spark, monkeypatch):
    texts = [(at, f"the cat sat on a mat while it rained on day {at % 7} of w{at}") for at in range(40)]
    score = lambda: {row.doc_id: row for row in lm_scoring.score_texts(
        spark.createDataFrame(texts, "doc_id long, text string"), F.col("doc_id") % 5 == 2).collect()}
    expected = score()
    monkeypatch.setattr(lm_scoring, "FREQUENT_WORDS", 6)
    monkeypatch.setattr(lm_scoring, "FREQUENT_PAIRS", 2)
    found = score()
    assert all(found[at].n_known == row.n_known and found[at].base_score == pytest.approx(row.base_score) for at, row in expected.items())
    assert all(found[at].score == pytest.approx(row.score, rel=0.1) for at, row in expected.items())


def test_steps_replace_what_they_no_longer_need(spark):
    store = lm_scoring.in_turn(spark, "steps")
    first, second, third = ({os.path.dirname(file) for file in store(spark.range(rows)).inputFiles()} for rows in (1, 2, 3))
    assert first == third != second and len(first) == 1


def test_unseen_words_have_the_probability_of_their_spelling(spark):
    texts = [*((at, "the other weather then gathered there") for at in range(30)), (30, "the thether"), (31, "the xqzjvkw"),
             (32, "the thetherthether"), (33, "the " + "thether" * 300)]
    scored = lm_scoring.score_texts(spark.createDataFrame(texts, "doc_id long, text string"), F.col("doc_id") >= 30).collect()
    score = {row.doc_id: row.score for row in scored}
    assert {row.n_known for row in scored if row.doc_id >= 30} == {2}
    assert score[30] > score[31] + 2 and score[30] > score[32] + 1 > score[33] and math.isfinite(score[33])
    assert len({row.base_score for row in scored if row.doc_id >= 30}) == 1


def test_seats_and_probabilities():
    cells = np.unique(np.random.default_rng(1).integers(0, lm_scoring.CONTEXTS * 256, 5000))
    model = lm_scoring.sample_model(cells, np.arange(1, len(cells) + 1)).reshape(-1, 256)
    assert np.allclose((10.0 ** model).sum(axis=1), 1, atol=1e-3)


@pytest.fixture(scope="module")
def ranks() -> bytes:
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_encoding(documents, rows, ranks):
    library = tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=bpe.Vocabulary(ranks).ids, special_tokens={})
    found = bpe.decode_ids(bpe.encode_texts(documents, ranks), ranks).collect()
    assert order((row.doc_id, list(memoryview(bytes(row.ids)).cast("I")), row.decoded.decode()) for row in found) == order(
        (doc_id, library.encode_ordinary(text or ""), text or "") for doc_id, text, _ in rows)
    encoder = bpe._encoder(ranks)[1]
    for text in [" a  b", "a \n b", "\n ", "x\x1c y", "日本語 テスト  ", "<|endoftext|>", "\t\t  a", "it's we'll  're"]:
        assert list(memoryview(encoder.encode(text)).cast("I")) == library.encode_ordinary(text)


def test_endings_are_the_tokens_that_end_at_each_byte(ranks):
    vocabulary, data, read = bpe.Vocabulary(ranks), " the theory, überall\n\n\n  1234".encode(), 0
    for end, byte in enumerate(data, 1):
        read, found = vocabulary.endings[read | byte]
        assert found == [(vocabulary.ids[data[at:end]], end - at) for at in range(end) if data[at:end] in vocabulary.ids]


def test_edited_piece(ranks):
    vocabulary = bpe.Vocabulary(ranks)
    piece = bpe.EncodedPiece(vocabulary, b"theonorthtionsheringblewh" * 40)
    assert piece.replace(300, 303, b"xyzzy") < 300
    piece.append(b"ing")
    assert piece.ids() == bpe.EncodedPiece(vocabulary, piece.data).ids() == vocabulary.merge(piece.data)


def test_packing(documents, rows, ranks):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = packing.pack_pieces(packing.token_pieces(documents, ranks), group_pieces=40).toPandas()
    texts = collections.defaultdict(bytes)
    for row in found.sort_values(["doc_id", "start"]).drop_duplicates(["doc_id", "start"]).itertuples():
        texts[None if math.isnan(row.doc_id) else row.doc_id] += row.ids
    assert {key: list(memoryview(ids).cast("I")) for key, ids in texts.items()} == {
        doc_id: library.encode(text or "", add_special_tokens=False).ids + [0] for doc_id, text, _ in rows}
    found = found.sort_values(["sequence_id", "offset"])
    ends = found.groupby("sequence_id")["length"].cumsum()
    assert (found["offset"] == ends - found["length"]).all() and ends.max() <= 2048


def test_chats(spark):
    text = "</s>[INST] ok [/INST] \\"
    events = [(1, 0, 0, "message", "user", text), (1, 1, 1, "delta", "assistant", "dra"), (1, 1, 2, "regenerate", None, None),
              (1, 1, 3, "delta", None, text), (1, 1, 4, "delta", None, "!"), (1, 0, 5, "edit", None, text + "?"), (2, 0, 0, "delta", None, None)]
    log = spark.createDataFrame(events, "conv_id long, message long, seq long, kind string, role string, text string")
    found = {row.conv_id: [tuple(turn) for turn in row.turns] for row in chat_format.read_back(chat_format.format_conversations(log)).collect()}
    assert found == {1: [("user", text + "?"), ("assistant", text + "!")], 2: [("", "")]}


def test_urls(spark):
    pages = [(1, "http://WWW.example.com/en/1?x", None), (2, "https://a.net/es/x#y", ""), (3, None, "x"), (4, "nothing", "x"),
             (5, "http://bad.org/x", '<a href="http://a.net/es/">'), (6, "http://good.org", "x"), (7, "http://a.example.com/en/", "x")]
    found = url_filter.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {row.page_id: (row.host, row.path, row.rule, row.verdict) for row in found} == {
        1: ("www.example.com", "/en/1", "www.example.com/en/", "allow"), 2: ("a.net", "/es/x", "net/es/", "block"), 3: ("", "", None, "allow"),
        4: ("", "", None, "allow"), 5: ("bad.org", "/x", None, "block"), 6: ("good.org", "", None, "allow"),
        7: ("a.example.com", "/en/", "example.com/en/", "block")}


def test_page_text(spark):
    page = ('<body><header>Site</header><nav>menu</nav><main><article class="post-1"><header><h1>A &amp; b</h1></header><p>One<p>two <b>x'
            '<br>y</p><form>name</form><div class="comments"><p>nice</div></article></main><footer>f')
    pages = [(1, "http://h.org/", page), (2, None, None), (3, "x", ""), (4, "http://h.org/2", "plain < text"), (4, "http://h.org/2", "plain < text")]
    found = html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert order((row.page_id, row.text) for row in found) == order([(1, "A & b One two x y"), (2, ""), (3, ""), (4, "plain < text"), (4, "plain < text")])


def test_far_hosts(spark):
    pages = spark.createDataFrame([(0, "http://h0.org/"), (1, "http://bad.net/es/")], "page_id long, url string")
    hosts = [*(f"h{at}.org" for at in range(14)), "bad.net"]
    links = spark.createDataFrame(list(zip(hosts, hosts[1:])), "source string, target string")
    assert {row.page_id: row.verdict for row in url_filter.judge_urls(pages, links=links).collect()} == {0: "block", 1: "block"}


def test_whole_article(spark):
    long = "Some words of the story. " * 40
    part = lambda title, end="": f'<ul><li><a href="/">Home</a></ul><article><h1>{title}</h1><div class="body"><p>{long}</p></div>{end}</article>'
    intro = f'<div class="body"><p>Intro.</p></div><div class="story"><p>{long}</p></div>'
    bare = f'<div class="body"><p>{long}</p></div>'
    pages = [(1, part("Title")), (2, part("Other", "<div>The end</div>")), (3, intro), *((at, bare) for at in range(4, 9))]
    rows = [(at, f"http://h.org/{at}", f"<html><body>{page}</body></html>") for at, page in pages]
    found = {row.page_id: row.text for row in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    long = long.strip()
    assert found == {1: f"Title {long}", 2: f"Other {long} The end", 3: f"Intro. {long}", **dict.fromkeys(range(4, 9), long)}


@pytest.mark.parametrize("start, end", [
    ('<div class="content-sidebar-wrap">', "</div>"), ('<article class="post comments-open">', "</article>"),
    ('<main class="with-sidebar">', "</main>"), ('<main><article class="post comments-open">', "</article></main>"),
    ('<form id="aspnetForm">', "</form>"), ('<div class="sidebar"><article>', "</article></div>"), ('<div class="notice">', "</div>"), ("<head>", "")])
def test_wrappers_named_like_noise(start, end):
    page = (f'<html>{start}<nav>menu</nav><h1>Title</h1><p>Some words of the story.</p><div class="sidebar">aside</div>'
            f'<div id="comments"><ol class="comment-list"><li class="comment"><article class="comment-body"><p>{"nice " * 9}</p></article></ol></div>'
            f'{end}<aside class="related"><article><p>Other</p></article></aside><footer><p>Site</p></footer>')
    assert html_text.article_text(page, None) == "Title Some words of the story."


def test_noise_alone_is_no_article():
    for page in ("<nav>menu</nav>", '<div class="ad">Buy</div>', '<ul class="menu"><li><a href="/">Home</a></ul>'):
        assert html_text.article_text(page, None) == ""


def test_empty_tables(documents, ranks):
    empty = documents.where("false")
    for found in (exact_dedup.duplicate_groups(empty), near_dedup.near_duplicates(empty), substring_dedup.remove_repeats(empty),
                  quality_rules.judge(empty), lm_scoring.score_texts(empty, F.lit(False)), bpe.encode_texts(empty, ranks),
                  packing.pack_pieces(packing.token_pieces(empty, ranks))):
        assert found.count() == 0
