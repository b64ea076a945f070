"""Each text operator against a brute-force version on small made-up rows, odd ones included."""

import hashlib
import os
import re
import time
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from petroframe.llm import contamination, html, language, mixing, ngrams, passages, tokens, vectors, words
from petroframe.llm.components import components
from petroframe.llm.prefix_tree import PrefixTree
from petroframe.llm.row_filter import possible_partner
from tests.llm.corpus import DOCS, SPACED, edited, lower, odd_texts, prose


def groups(n, links, ids):
    """Smallest id that each row reaches."""
    group = list(range(n))
    for a, b in links:
        old, new = group[a], group[b]
        group = [new if g == old else g for g in group]
    return [min(ids[j] for j in range(n) if group[j] == group[i]) for i in range(n)]


@pytest.fixture(scope="module")
def texts():
    base = [prose(k, 60) for k in range(6)]
    near = [edited(base[k % 3], 100 + k, 0.01 + 0.01 * (k % 4)) for k in range(24)]
    return odd_texts() + base + near + base[:2] + [base[0] + " " + base[3]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(7 * k + 3, text, "en", f"s{k % 3}" if k % 5 else None, 0) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.mark.parametrize("block", [500_000, 200])
def test_similar_documents(docs, texts, monkeypatch, block):
    monkeypatch.setattr(ngrams, "BLOCK_NGRAMS", block)
    found = {r["doc_id"]: r for r in ngrams.similar_documents(docs).collect()}
    sets = []
    for text in texts:
        own = SPACED.findall(lower(text))
        sets.append({tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set())
    links = [(i, j) for i in range(len(sets)) for j in range(i)
             if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    ids = [7 * k + 3 for k in range(len(texts))]
    assert [found[i]["component_id"] for i in ids] == groups(len(ids), links, ids)
    assert [found[i]["n_shingles"] for i in ids] == [len(s) for s in sets]


def test_prefix_tree_finds_all_similar_sets():
    pick = np.random.default_rng(1)
    base = [np.unique(pick.integers(0, 200, 40)) for _ in range(5)]
    sets = [np.unique(np.append(s[pick.random(len(s)) > 0.1], pick.integers(0, 200, 3))) for s in base * 8]
    tree, sizes = PrefixTree(), np.array([len(s) for s in sets])
    for row, own in enumerate(sets):
        similar = {j for j in range(row) if 4 * len(np.intersect1d(own, sets[j])) >= 3 * len(np.union1d(own, sets[j]))}
        assert set(tree.similar(own, len(own), sizes, lambda _: False)) == similar
        tree.add(row, own, len(own))


def test_long_texts_are_hashed_in_pieces(monkeypatch):
    """The same hashes come out, also of words longer than a piece, in little memory."""
    text = pa.array([prose(1, 400) + " " + "x" * 700 + " " + prose(2, 40)])
    (_, whole), = words.chunks(text, words.SPACED)
    expected, stems = whole.hashes, whole.stems(3)
    for size in (64, 100, 333):
        monkeypatch.setattr(words, "CHUNK_BYTES", size)
        (_, chunk), = words.chunks(text, words.SPACED)
        assert (chunk.hashes == expected).all() and (chunk.stems(3) == stems).all()
    monkeypatch.setattr(words, "CHUNK_BYTES", 1 << 20)
    long = pa.array(["some words of text " * 2_000_000])
    tracemalloc.start()
    (_, chunk), = words.chunks(long, words.SPACED)
    assert len(np.unique(chunk.hashes)) == 4
    assert tracemalloc.get_traced_memory()[1] < 12 * long.nbytes
    tracemalloc.stop()


def test_components_of_chains_and_stars(spark):
    chain = [(k, k + 1) for k in range(100, 130)]
    star = [(7, k) for k in range(8, 60)]
    links = spark.createDataFrame([*chain, *star, (5, 5), (None, 3)], "a long, b long")
    assert {r["node"]: r["component"] for r in components(links).collect()} == {
        **{k: 100 for k in range(100, 131)}, **{k: 7 for k in range(7, 60)}}


def test_contamination(spark, docs, texts):
    items = [(1, texts[9]), (2, " ".join(texts[10].split()[20:31])), (3, prose(999, 30)), (4, None), (None, texts[11]), (1, texts[9]), (5, "one")]
    found = {r["doc_id"]: r for r in contamination.find_contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for k, text in enumerate(texts):
        own, hit, names = word.findall(lower(text)), set(), set()
        for item, item_text in items:
            item_words = word.findall(lower(item_text))
            size = min(13, len(item_words))
            for window in [item_words[i : i + size] for i in range(len(item_words) - size + 1)] if size else []:
                for i in range(len(own) - size + 1):
                    if own[i : i + size] == window:
                        hit.update(range(i, i + size))
                        names |= {str(item)} if item is not None else set()
        row = found[7 * k + 3]
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        assert (row["n_words"], row["n_hit"], row["n_items"], row["items_sha256"]) == (len(own), len(hit), len(names), digest)
        assert row["contaminated"] == (len(hit) > 0 and 20 * len(hit) >= len(own))


def test_mix_meets_targets(docs):
    rows = mixing.mixed_words(docs.unionByName(docs.limit(3))).collect()
    assert len(rows) == docs.count() + 3
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in rows)
    for source in {r["source_size"] for r in rows}:
        own = [r for r in rows if r["source_size"] == source]
        assert own[0]["target"] <= 3 * source
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1
    assert sum({r["source_size"]: r["target"] for r in rows}.values()) == pytest.approx(sum(r["size"] for r in rows))


def test_copies_of_all_sources_form_one_run(docs):
    """Sorted by position, copies follow each other word by word, whatever source they come from."""
    rows = mixing.curriculum(docs.unionByName(docs.limit(3))).collect()
    run = sorted((c["start"], c["words"], c["position"], r["source"] or "") for r in rows for c in r["copies"] if c["words"])
    next_start = 0
    for start, words, _, _ in run:
        assert start == next_start
        next_start += words
    assert [p for _, _, p, _ in run] == sorted(p for _, _, p, _ in run)
    assert next_start == sum(c["words"] for r in rows for c in r["copies"])
    assert len({source for *_, source in run[:len(run) // 2]}) > 1


def test_small_sources_stop_at_three_copies(spark):
    sizes = spark.createDataFrame([("a", 1000), ("b", 10), ("c", 10), (None, 500)], "source string, size long")
    targets = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    # b and c fill up at 30 each; 1,460 words are left for a and the null source, which weigh 1 each.
    assert targets == pytest.approx({"a": 730, "b": 30, "c": 30, None: 730})


def test_tokens_round_trip(docs, texts, monkeypatch):
    monkeypatch.setattr(tokens, "SHARD_IDS", 500)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = sorted(tokens.token_index(tokens.write_tokens(docs, file)).collect(), key=lambda r: r["doc_id"])
    assert len(rows) == len(texts)
    tokenizer, start = Tokenizer.from_file(file), 0
    for row, text in zip(rows, texts, strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, tokens.END], "<u4")
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


@pytest.mark.parametrize("positions", [[0], [0, 0, 0], [0, 5, 5, 900], list(range(0, 9000, 7)), [0, 1 << 40]])
def test_boundaries_round_trip(positions):
    code = tokens.Boundaries(tokens.Boundaries.encode(np.array(positions)))
    assert code.all().tolist() == positions
    assert [code.select(i) for i in range(len(positions))] == positions


def test_near_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BUCKET", 8)
    monkeypatch.setattr(vectors, "TILE", 16)
    pick = np.random.default_rng(3)
    x = pick.standard_normal((20, 32))
    x = np.concatenate([x, x[:12] + 0.2 * pick.standard_normal((12, 32)), *[x[:1] + 0.15 * pick.standard_normal((30, 32))], x[:3], 5 * x[:2]])
    bad = [None, [], [0.0] * 32, [float("nan")] + [1.0] * 31, [None] + [1.0] * 31, [1.0] * 8]
    rows = [(k, v) for k, v in enumerate([*x.tolist(), *bad])]
    found = {r["vec_id"]: r for r in vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    close = unit @ unit.T >= vectors.COSINE
    np.fill_diagonal(close, False)
    expected = groups(len(x), np.argwhere(close).tolist(), list(range(len(x)))) + list(range(len(x), len(rows)))
    assert [found[k]["component_id"] for k in range(len(rows))] == expected
    assert [found[k]["n_links"] for k in range(len(rows))] == [*close.sum(1).tolist(), *[0] * len(bad)]


@pytest.mark.parametrize("width", [1, 2, 5, 13, 26, 50])
def test_runs_of_words_are_hashed_in_few_steps(width):
    class Counted(np.ndarray):
        steps = 0

        def __array_ufunc__(self, ufunc, method, *inputs, **options):
            Counted.steps += ufunc is np.multiply
            out = getattr(ufunc, method)(*[np.asarray(x) for x in inputs], **options)
            return out.view(Counted)

    hashes = np.random.default_rng(1).integers(0, 1 << 64, 60, np.uint64, endpoint=False)
    step = int(words._STEP)
    sums = [sum(int(h) * step ** (width - 1 - k) for k, h in enumerate(hashes[i : i + width])) + width for i in range(61 - width)]
    found = words.runs(hashes.view(Counted), width)
    assert np.asarray(found).tolist() == words.mix(np.array([x % (1 << 64) for x in sums], np.uint64)).tolist()
    assert Counted.steps <= 2 + 2 * width.bit_length()
    assert len(words.runs(hashes[: width - 1], width)) == 0


def test_repeated_passages(spark):
    passage, own = prose(1, 70), [prose(k, 90) for k in range(2, 7)]
    texts = [own[0] + " " + passage, f"{own[1]}\n{passage} {own[2]}", passage, own[3] + " " + " ".join(passage.split()[:40]), own[4], None, ""]
    found = passages.delete_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["text"] for r in found] == [texts[0], f"{own[1]}\n{own[2]}", "", texts[3], texts[4], None, ""]
    assert [r["n_removed"] for r in found] == [0, 70, 70, 0, 0, 0, 0]


def test_main_text():
    page = """<html><head><title>T</title><style>p{}</style></head><body><div id="menu"><a href=x>Home</a></div>
    <div class="post"><h2>News &amp; more</h2><p>Hello <i>big</i>\n world<p>Next<script>if(a<b){"</p>"}</script> part</div>
    <div class=sidebar><div>x</div>yy</div><div id="comments"><p>nice!</p></div><form><input>go</form></body>"""
    assert html.main_text(page) == "News & more\n\nHello big world\n\nNext part"
    assert html.main_text(None) == html.main_text("") == html.main_text("<nav>only</nav>") == ""
    assert html.main_text("<article>a<div class=ad>buy</div>b &lt;c&gt;</article><p>far away") .startswith("a\n\nb <c>")


def test_letters_that_grow_in_lower_case():
    page = "<title>\u0130stanbul \u0130\u0130</title><p>before \u0130<SCRIPT>x</Script> after<p>end"
    assert html.main_text(page) == "before \u0130 after\n\nend"


def test_passages_quoted_in_part_before(spark):
    """An early document has two thirds of each passage, two later ones have all of it."""
    whole = [prose(1000 + k, 60) for k in range(40)]
    texts = [f"{prose(k, 20)} {' '.join(p.split()[:40])} {prose(100 + k, 20)}" for k, p in enumerate(whole)] + whole * 2
    found = passages.delete_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["n_removed"] for r in found] == [0] * 80 + [60] * 40


def test_deleting_passages_needs_one_python_worker_per_task(spark):
    """Each further worker would hold a batch of whole texts of its own."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = passages.delete_repeats(spark.createDataFrame([(1, "a b c"), (2, "d")], "doc_id long, text string"))
        plan = found._jdf.queryExecution().executedPlan().initialPlan()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")

    def workers(node, above=0):
        name, below = node.nodeName(), node.children()
        here = 0 if "Exchange" in name else above + ("EvalPython" in name)
        return max([here, *(workers(below.apply(k), here) for k in range(below.size()))])

    assert workers(plan) == 1


def test_row_filter_never_misses_a_partner(spark):
    rows = spark.range(4000).select(F.xxhash64("id").alias("hash"), "id")
    test = possible_partner(rows.where("id < 500"), "hash")
    kept = {r["id"] for r in rows.where(test(F.col("hash"))).collect()}
    assert kept >= set(range(500)) and len(kept) < 510
    assert rows.where(possible_partner(rows.where("false"), "hash")(F.col("hash"))).count() == 0


def test_repeats_within_a_text_keep_the_first(spark):
    """Against a plain version: an earlier document has the passage, or the same text has it before."""
    sentence, whole = prose(9, 10), prose(10, 120)
    texts = [f"{sentence} " * 12, "word " * 3000, f"{whole} {prose(11, 30)} {whole}", f"{sentence} " * 7, f"{whole} {whole}", prose(12, 60)]
    seen, expected = {}, []
    for number, text in enumerate(texts):
        own, gone = text.split(), set()
        for at in range(len(own) - 49):
            earlier = seen.setdefault(tuple(own[at : at + 50]), (number, at))
            if earlier[0] < number or earlier[1] + 50 <= at:
                gone.update(range(at, at + 50))
        expected.append([word for k, word in enumerate(own) if k not in gone])
    found = passages.delete_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["text"].split() for r in found] == expected
    assert [len(words) for words in expected] == [50, 50, 150, 0, 0, 60]


@pytest.mark.parametrize("page", [
    '<article class="post has-sidebar"><p>text</article>', '<main class="no-sidebar sidebar"><p>text</main>',
    '<div class="content comments-open"><p>text</div>', '<div class="widget"><div><article>text</article></div></div>',
    '<form><main>text</main></form>', '<div class="ad"><div>text</div>'])
def test_marks_of_the_layout_keep_the_article(page):
    assert html.main_text(page + '<div class="big sidebar">menu</div><div class="cookie-banner">ok?</div>') == "text"


def test_short_blocks_stay_and_menus_go():
    menu = "<div class=top><ul>" + "".join(f"<li><a href=/{k}>Topic {k}</a>" for k in range(9)) + "</ul></div>"
    page = f"""<body>{menu}<div><h1>Title</h1><div class="ad">buy</div><p>Short start.</p><form>mail?</form><p>{prose(1, 90)}</p>
    <ul><li><a href=x>Source</a></ul><div class="share">tell</div><p>The end.</p></div>{menu}<div>&copy; 2020 Somebody</div>"""
    assert html.main_text(page).split("\n\n") == ["Title", "Short start.", prose(1, 90), "Source", "The end."]
    assert html.main_text("<p><a href=x>One</a><p><a href=y>Two</a>") == "One\n\nTwo"


@pytest.mark.parametrize(("page", "expected"), [
    ('<article><p>Text of the page.</article><div id="comments"><article class="comment-body">Nice!</article></div>', "Text of the page."),
    ('<div class="alert"><p>We updated our terms of use.</div><div><p>Text of the page.</div>', "Text of the page."),
    ('<article><p>Text of the page.</article><div class="thread"><p>I read this twice.<p>So did I.</div>', "Text of the page."),
    ('<header>Site</header><article><header><h1>Title</h1></header><p>Text.</article>', "Title\n\nText."),
    ("<article><p>Let <math><mi>x</mi><mo>=</mo><mn>1</mn></math> hold.</article>", "Let x=1 hold."),
    ('<main><h1>Title</h1><article><p>The whole story is here.</article></main><p>Reader: no!', "Title\n\nThe whole story is here."),
    ('<article><p>The story is quite long.</article><div class="cards"><article>More</article></div>', "The story is quite long."),
    ("<p>a <b", "a <b"), ('<p title="a>b" class=x>one<p title="two>three', "one")])
def test_parts_around_the_article(page, expected):
    assert html.main_text(page).startswith(expected) and len(html.main_text(page)) < len(expected) + 20


@pytest.mark.parametrize("part", ["<a", "a", "<a ", '<p "', '<p x="', "<p x='>", '<a x=">" ', "<!", "<!--", "<p>", "<div><article>", "</p>", "<script>", 'class ="', "&"])
def test_broken_pages_take_time_in_proportion(part):
    start = time.process_time()
    html.main_text("<" + part * (300_000 // len(part)))
    assert time.process_time() - start < 5


def written_tokens(docs):
    return tokens.token_index(tokens.write_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


TEXT_OPERATORS = [ngrams.similar_documents, mixing.mixed_words, mixing.training_order, passages.delete_repeats,
                  language.identify_documents, written_tokens, lambda docs: contamination.find_contamination(docs, docs.select(
                      F.col("doc_id").alias("item_id"), "text"))]


@pytest.mark.parametrize("operator", TEXT_OPERATORS)
def test_empty_table(docs, operator):
    assert operator(docs.where(F.lit(False))).count() == 0


def test_empty_vectors_and_pages(spark):
    assert vectors.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    assert html.extract_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


@pytest.mark.parametrize("operator", [o for o in TEXT_OPERATORS if o is not mixing.training_order])
def test_repeated_rows_null_ids_and_clashing_columns(docs, operator):
    """One row comes out for every row, whatever the table's other columns are called."""
    rows = docs.where("doc_id < 60")
    rows = rows.unionByName(rows.where("doc_id > 50")).unionByName(rows.where("doc_id = 45").withColumn("doc_id", F.lit(None).cast("long")))
    clashing = rows.withColumns({name: F.lit("x") for name in "row n size mark score start word component_id words hash item_id taken".split()})
    assert operator(clashing).count() == rows.count()


def test_pieces_are_encoded_like_whole_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        spec = file.read()
    texts = ["a  b", " lead", "trail ", "a  b  c", "<|endoftext|> x", "don't 12 34!!  ?", "\t\n x", "", "a b\n c",
             "a\u00a0 \u00a0b", "é \u3000 é", "\u2003 \u2003 \u2003", "слово слово \u00a0слово"]
    tokenizer = Tokenizer.from_str(spec)
    (ids, counts), = tokens.encode(pa.array(texts), spec)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert ids.tolist() == [i for own in expected for i in own]
    assert counts.tolist() == [len(own) for own in expected]
