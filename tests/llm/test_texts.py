"""Row-wise corpus operators against plain restatements, on small made-up rows."""

import base64
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from wakeline.llm import bpe, contamination, language, page_text, pretokens, pseudonyms, token_counts, url_filter

tiktoken = pytest.importorskip("tiktoken")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = ["'", "s", "t", "re", "ve", "ll", "m", "d", " ", "  ", "\n", "\t", "a", "é", "1", "٣", "!", "🙂", "the", " of", "x" * 300]
texts = st.lists(st.sampled_from(PARTS), max_size=14).map("".join)


@pytest.fixture(scope="module")
def merger():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return bpe.Merger(bpe.read_ranks())


def count(merger, text):
    return int(merger.encode(pretokens.cut_texts(pa.array([text])))[1].sum())


def test_tokens_equal_the_library(merger):
    encoding = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=merger.ranks, special_tokens={})

    @settings(max_examples=300, deadline=None)
    @given(st.lists(texts, min_size=1, max_size=5))
    def check(rows):
        ids, _ = merger.encode(pretokens.cut_texts(pa.array(rows)))
        assert ids.tolist() == [i for t in rows for i in encoding.encode_ordinary(t)]

    check()


def test_words_of_all_sizes_are_merged_as_by_the_library(merger):
    encoding = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=merger.ranks, special_tokens={})
    rng = random.Random(11)
    small = bpe.Merger(merger.ranks, limit=500)
    for _ in range(4):  # the small memory is emptied in between
        words = ["".join(rng.choices(["th", "er", "a", "ing", "é", "ß", "漢", "oo"], k=rng.randint(1, 110))) for _ in range(600)]
        rows = [" ".join(words[i:i + 50]) for i in range(0, 600, 50)]
        for m in (small, merger.fresh()):
            ids, sizes = m.encode(pretokens.cut_texts(pa.array(rows)))
            assert ids.tolist() == [i for t in rows for i in encoding.encode_ordinary(t)] and sizes.sum() == len(ids)


def test_a_process_prepares_ranks_once_for_each_state_of_their_file(tmp_path, monkeypatch):
    prepared = []
    prepare = bpe.PairRanks.__init__
    monkeypatch.setattr(bpe.PairRanks, "__init__", lambda self, ranks: (prepared.append(len(ranks)), prepare(self, ranks))[1])

    def write(tokens, changed):
        lines = [base64.b64encode(t) + b" %d\n" % i for i, t in enumerate([*(bytes([b]) for b in range(256)), *tokens])]
        (tmp_path / "own.tiktoken").write_bytes(b"".join(lines))
        os.utime(tmp_path / "own.tiktoken", (changed, changed))

    def ids():
        return bpe.open_merger(str(tmp_path), "own.tiktoken").encode(pretokens.cut_texts(pa.array(["abab"])))[0].tolist()

    write([b"ab"], 1)
    assert [ids() for _ in range(3)] == [[256, 256]] * 3 and prepared == [257]
    write([b"ab", b"abab"], 2)
    assert ids() == [257] and prepared == [257, 258]


def test_encode_and_decode_round_trip(spark, merger):
    rows = [(1, "It's  fine.\n"), (2, None), (3, ""), (3, "é🙂" * 5000), (None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumnRenamed("doc_id", "IDS_OF")
    out = bpe.decode_ids(bpe.encode_texts(docs)).collect()
    assert sorted(bytes(r["decoded"]).decode() for r in out) == sorted(t or "" for _, t in rows)


def test_counts_after_edits_equal_a_new_count(merger):
    rng = random.Random(3)
    for _ in range(300):
        text = "".join(rng.choice(PARTS[:-1]) for _ in range(rng.randint(0, 20)))
        cut = pretokens.cut_texts(pa.array([text]))
        tree = token_counts.CountTree(text, cut.characters, merger.encode(cut)[1])
        for _ in range(3):
            a, b = sorted(rng.randint(0, len(text)) for _ in range(2))
            edits = [{"start": a, "stop": b, "value": rng.choice(PARTS[:-1])}]
            for low, high, part in tree.touched(edits):
                tree.settle(low, high, part, count(merger, part))
            text = pseudonyms.apply_edits(text, edits)
            assert tree.total == count(merger, text)


def test_kept_trees_follow_edits_run_after_run(spark, merger, tmp_path):
    rng = random.Random(7)
    start = {i: "".join(rng.choice(PARTS[:-1]) for _ in range(rng.randint(0, 40))) for i in range(30)} | {30: None, 31: "", 32: "a word " * 3000}
    schema = "doc_id long, text string"
    token_counts.plant_trees(spark.createDataFrame(list(start.items()), schema)).write.parquet(f"{tmp_path}/0")
    texts = dict(start)
    for turn in range(2):
        edits = {}
        for i, text in texts.items():
            a, b = sorted(rng.randint(0, len(text or "")) for _ in range(2))
            edits[i] = None if i % 5 == 4 else [] if i % 5 == 3 else [(a, min(b, a + 9), rng.choice(PARTS[:-1]))]
        changes = spark.createDataFrame(list(edits.items()), "doc_id long, edits array<struct<start: int, stop: int, value: string>>")
        trees = spark.read.parquet(f"{tmp_path}/{turn}").select("doc_id", "text", "tree")
        token_counts.count_after_edits(trees.join(changes, "doc_id")).write.parquet(f"{tmp_path}/{turn + 1}")
        found = {r.doc_id: r for r in spark.read.parquet(f"{tmp_path}/{turn + 1}").collect()}
        assert len(found) == len(texts)
        for i, text in texts.items():
            new = pseudonyms.apply_edits(text or "", [dict(zip(("start", "stop", "value"), e)) for e in edits[i] or []]) if edits[i] else text
            r = found[i]
            assert (r.text, r.n_tokens, r.n_tokens_edited) == (new, count(merger, text or ""), count(merger, new or ""))
            assert token_counts.unpack_leaves(r.tree).sum(axis=1).tolist() == [len(new or ""), r.n_tokens_edited]
            texts[i] = new
        assert found[32].n_encoded_again < 60 and found[3].n_encoded_again == 0
    bare = spark.createDataFrame([(1, "two words", None, None)], f"{schema}, tree binary, edits array<struct<start: int, stop: int, value: string>>")
    row = token_counts.count_after_edits(bare).first()
    assert (row.n_tokens, row.n_encoded_again) == (count(merger, "two words"), 9)
    assert token_counts.count_after_edits(bare.limit(0)).count() == 0
    counts = token_counts.count_after_edits(trees.join(changes, "doc_id"), keep_trees=False).collect()
    assert {r.doc_id: r.asDict() for r in counts} == {i: {c: r[c] for c in ("doc_id", "n_tokens", "n_tokens_edited", "n_encoded_again")} for i, r in found.items()}


@given(st.integers(2, 500), st.binary(min_size=1, max_size=8))
@settings(max_examples=30, deadline=None)
def test_permutation_is_one_to_one_and_turns_back(size, key):
    p = pseudonyms.Permutation(key)
    new = [p.forward(x, size, "number") for x in range(size)]
    assert sorted(new) == list(range(size)) and [p.backward(x, size, "number") for x in new] == list(range(size))


# The values below are made up; the card number is a public test number.
@pytest.mark.parametrize(("kind", "value"), [
    ("card", "4111 1111 1111 1111"), ("date", "2024-02-29"), ("date", "03/25/2024"), ("ip", "10.0.0.255"),
    ("phone", "+1 (212) 555-0100"), ("ssn", "078-05-1120"), ("address", "Jo.Doe7@mail.example.com")])
def test_pseudonyms_keep_the_format(kind, value):
    key = pseudonyms.Permutation(b"test")
    new = pseudonyms.pseudonym(value, kind, key)
    assert new != value and pseudonyms.pseudonym(new, kind, key, back=True) == value
    edits = pseudonyms.replacements(f"See {value}, and {value}.", key)
    assert [e["value"] for e in edits] == [new, new] and {e["kind"] for e in edits} == {kind}


def test_other_numbers_stay(spark):
    text = "Version 2.0.1 of 4111111111111112 in 1999, 300.1.1.1"  # made up; no valid check digit
    row = pseudonyms.pseudonymise(spark.createDataFrame([(text,), (None,)], "text string"), "k").collect()
    assert sorted((r["text"] or "", len(r["edits"])) for r in row) == [("", 0), (text, 0)]


@pytest.mark.parametrize("before, card, after", [
    ("", "4111 1111 1111 1111", " 123"), ("", "4111-1111-1111-1111", "-123"), ("", "4111 1111 1111 1111", " 12/27"),
    ("", "4111111111111111", " 123"), ("", "4111-1111-1111-1111", "-1227"), ("12 ", "4111 1111 1111 1111", ""),
    ("12-", "4111-1111-1111-1111", ""), ("", "3782 822463 10005", " 1234")])
def test_card_numbers_beside_other_numbers(before, card, after):
    # These are the card issuers' public test numbers.
    key = pseudonyms.Permutation(b"k")
    edits = pseudonyms.replacements(f"pay {before}{card}{after} now", key)
    start = 4 + len(before)
    assert edits == [{"start": start, "stop": start + len(card), "kind": "card", "value": pseudonyms.pseudonym(card, "card", key)}]


def test_main_text():
    page = """<html><head><title>T</title></head><body><nav><a href=x>Home</a></nav><div id="cookie-notice">We use cookies.</div>
      <div class=content><h2>Head</h2><p>A long paragraph, with text &amp; more.<p>Second <i>o</i>ne;<br>here.<script>x="</p>"</script>
      <div class="comments"><p>Great, really great!</p></div></div><footer>&copy; us</footer>"""
    assert page_text.main_text(page) == "Head A long paragraph, with text & more. Second one; here."
    assert [page_text.main_text(p) for p in (None, "", "<p>", "<!-- x", "plain")] == ["", "", "", "", "plain"]


@pytest.mark.parametrize("wrapper", [
    '<form id="aspnetForm">{}</form>', '<div class="content-sidebar-wrap"><main>{}</main></div>', '<form><div class="has-sidebar"><article>{}</article></div></form>'])
def test_main_text_within_a_wrapper_named_like_an_aside(wrapper):
    article = "<h1>Head</h1><p>A long paragraph, with text and more of it.</p><p>A second one, which is about as long.</p>"
    beside = '<nav><a href=x>Home</a></nav>{}<div class="related"><article><p>Read this</p></article></div><footer>By us</footer>'
    text = "Head A long paragraph, with text and more of it. A second one, which is about as long."
    assert page_text.main_text(f"<body>{wrapper.format(beside.format(article))}") == text


def test_many_comments_are_not_the_main_text():
    comments = "<article class=comment><p>Great, thanks!</p></article>" * 40
    page = f"<div><p>A long paragraph, with text and more of it.</p></div><div class=comments>{comments}</div>"
    assert page_text.main_text(page) == "A long paragraph, with text and more of it."


def test_url_rules():
    trie = url_filter.UrlTrie(["net/", "example.com/de/", "a.org/pri"], ["example.net/en/", "org/fr/"])
    judge = lambda url: (trie.match(*url_filter.split_url(url)) or (None,))[0]
    assert [judge(u) for u in ("http://X.example.NET/en/1?q", "http://example.net/enx", "http://net.example.com/de/", "http://example.com/de",
                               "http://b.a.org/private", "http://planet/", "http://example.net")] == [
        "example.net/en/", "net/", "example.com/de/", None, "a.org/pri", None, None]
    assert url_filter.split_url(None) == url_filter.split_url("x/y") == ("", "")


def test_passages_are_found_with_edits_and_only_there():
    item = "The quick brown fox jumps over the lazy dog while seven wizards quietly boxed up forty jars of plum jam for winter."
    passages = contamination.Passages([(7, item), (8, None), (9, "")], contamination.Settings())
    edited = item.upper().replace("LAZY", "LAZIEST").replace(" ", "\n ")
    found = passages.find(pa.array([f"Before. {item} After.", edited, item[:60], None, "", "Nothing of it here at all." * 9]))
    assert [[h["item_id"] for h in f] for f in found] == [[7], [7], [], [], [], []]


def test_quotations_from_inside_an_item_are_found():
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9)))
    item, other = (" ".join(word() for _ in range(60)) for _ in range(2))
    passages = contamination.Passages([(7, item)], contamination.Settings())
    starts = [i for i in range(len(item) - 80) if item[i] != " " != item[i + 79]]
    found = passages.find(pa.array([f"{other}#{item[i:i + 80]}#{other}" for i in starts]))
    at = len(other) + 1
    assert found == [[{"item_id": 7, "start": at, "stop": at + 80, "edits": 0}]] * len(starts)
    edited = [f"{other}#{item[i:i + 20]}{item[i + 21:i + 50]}##{item[i + 50:i + 80]}#{other}" for i in starts]
    assert [[(h["item_id"], h["edits"] <= 3) for h in f] for f in passages.find(pa.array(edited))] == [[(7, True)]] * len(starts)
    assert passages.find(pa.array([f"{other}#{item[100:160]}#{other}", other])) == [[], []]


def test_segmentations_are_summed():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    pieces = language.Pieces()
    p = np.random.default_rng(1).random((len(pieces) + 1, 2)) / 100
    p[-1] = 0
    words = language.scan_words(pa.array(["the there, a international"]))
    got = language.Lattice(words.data, words.starts, words.ends, pieces).likelihood(p)

    def total(word, column):
        sums = [1.0]
        for end in range(1, len(word) + 1):
            sums.append(sum(sums[a] * p[pieces.find(pieces.key(word[a:end]))[0], column] for a in range(end)))
        return sums[-1]

    for i, (a, b) in enumerate(zip(words.starts, words.ends)):
        assert got[i] == pytest.approx([total(words.data[a:b].tobytes(), c) for c in (0, 1)])


def test_long_words_are_cut_between_characters():
    text = "x" + "語学" * 40 + " " + "é" * 30 + " ab"
    words = language.scan_words(pa.array([text, None, "ab"]))
    parts = [words.data[words.starts[w]:words.ends[w]].tobytes().decode() for w in words.word]
    assert "".join(parts) == " " + text + " ab"
    assert max(len(p.encode()) for p in parts) <= language.WORD_BYTES + 3
    assert words.first.tolist() == [0, len(parts) - 1, len(parts) - 1, len(parts)]


def test_pieces_of_every_length_are_found():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    pieces = language.Pieces()
    words = language.scan_words(pa.array(["international"]))
    p = np.zeros((len(pieces) + 1, 1))
    p[pieces.find(pieces.key(b" international"))] = 0.25
    assert language.Lattice(words.data, words.starts, words.ends, pieces).likelihood(p).tolist() == [[0.25]]


def test_languages_of_held_out_rows(spark, data_root):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    out = language.held_out("doc_id", 4, 2)
    found = language.identify_language(docs, language.learn_languages(docs.filter(~out)))
    rows = found.filter(out & found.lang.isNotNull()).collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.95 * len(rows)
    odd = spark.createDataFrame([(1, None, None), (2, "12 —", "en")], "doc_id long, text string, lang string")
    assert {r.lang_pred for r in language.identify_language(odd, language.learn_languages(odd.limit(0))).collect()} == {"und"}


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.characters(categories=["Nd"]), st.sampled_from("-+. @()/aé:²½Ⅷ")), max_size=40))
def test_digits_of_any_script_are_replaced_or_left(text):
    key = pseudonyms.Permutation(b"k")
    edits = pseudonyms.replacements(text, key)
    assert len(pseudonyms.apply_edits(text, edits)) == len(text) or any(e["kind"] == "ip" for e in edits)


def test_a_number_has_one_pseudonym_in_all_scripts():
    # Invented phone numbers.
    key = pseudonyms.Permutation(b"k")
    edits = [pseudonyms.replacements(t, key) for t in ("call 012-345-6789", "call ٠١٢-٣٤٥-٦٧٨٩", "call ०१२-३४५-६७८९")]
    values = [e[0]["value"] for e in edits]
    assert len({"".join(str(int(c)) if c.isdigit() else c for c in v) for v in values}) == 1 and len(set(values)) == 3
    assert pseudonyms.replacements(f"call {values[1]}", key)[0]["value"] != "٠١٢-٣٤٥-٦٧٨٩"


@pytest.mark.parametrize("piece, text", [
    ("<header><h1>Headline</h1></header>", "Headline"), ("<ul><li>One<li>Two</ul>", "One Two"),
    ("<table><tr><td>1<td>kg</table>", "1 kg"), ("<figure><img src=x><figcaption>A boat</figcaption></figure>", "A boat"),
    ("<pre><code>x = 1</code></pre>", "x = 1"), ("<h2><a href=x>Linked</a></h2>", "Linked")])
def test_a_marked_article_is_kept_whole(piece, text):
    body = "".join(f"<p>A long paragraph, with text; and more of it, number {i}, and so on, and on.</p>" for i in range(9))
    page = f'<body><header>Site</header><article>{piece}<div class="entry-content">{body}</div><div class=share>Share</div></article><footer>By us</footer>'
    assert page_text.main_text(page).split(" A long")[0] == text
    assert page_text.main_text(page).endswith("and on.")


@pytest.mark.parametrize("markup", ["<div>", "<nav>", "</section><p>"])
def test_pages_of_unclosed_tags_take_linear_time(markup):
    import time

    def seconds(n):
        start = time.process_time()
        page_text.main_text(f"{markup}some text" * n)
        return time.process_time() - start

    seconds(1000)
    assert seconds(40_000) < 40 * max(seconds(4000), 0.02)
