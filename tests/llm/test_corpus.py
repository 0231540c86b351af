"""Corpus operators against brute force, exact round trips and held-out rows."""

import hashlib
import itertools
import os
import random
import re
import time
import zlib
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm import chat, components, decontaminate, fingerprints, likelihood, packing, queries, similar, substrings, tables, tokens, toxicity
from tidemark.llm.html import visible_text

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
DOCS = "doc_id BIGINT, text STRING, source STRING"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: copies, near copies, shared passages, odd ones."""
    rnd = random.Random(5)
    word = lambda: "".join(rnd.choice("abcdeéß") for _ in range(rnd.randint(1, 6)))
    base = [[word() for _ in range(rnd.randint(3, 160))] for _ in range(30)]
    passage = [word() for _ in range(70)]
    out = [" ".join(b) for b in base] + [" ".join(base[3]), " ".join(base[4]).upper()]
    for b in base[:12]:
        near = [*b]
        near[len(b) // 2] = "changed"
        out.append("\t".join(near))
        out.append(" ".join([*b[:5], *passage, *b[5:]]))
    out += ["", None, " \n ", "one", "One", "x " * 300, "  \u0000 é", "a" * 20000, "<|endoftext|> it's 12  "]
    return {7 * i % 101: t for i, t in enumerate(out)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "made up") for i, t in texts.items()], DOCS).repartition(3)


def test_similar_documents_equal_brute_force(docs, texts):
    for n, percent in ((4, 85), (5, 80), (2, 40)):
        sets, root = {}, {i: i for i in texts}
        for i, t in texts.items():
            w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER))
            sets[i] = {tuple(w[k : k + n]) for k in range(max(1, len(w) - n + 1))} if w else set()

        def find(x):
            return x if root[x] == x else find(root[x])

        for a, b in itertools.combinations(texts, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                a, b = sorted((find(a), find(b)))
                root[b] = a
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_documents(docs, n, percent).collect()}
        assert got == {i: (len(sets[i]), find(i)) for i in texts}


def test_rows_of_a_frequent_key_are_dealt_over_tasks(spark):
    rows = spark.range(0, 4000).selectExpr("if(id % 2 = 0, 7, id) AS key", "id + 1 AS doc_id")
    keys = rows.groupBy("key").agg(F.count("*").cast("int").alias("size"), F.min("doc_id").alias("hub")).where("size > 1 or key < 100")
    want = sorted((7 if i % 2 == 0 else i, i + 1) for i in range(4000) if i % 2 == 0 or i < 100)
    for limit in (1000, 10):  # keys that are broadcast, and keys that aren't
        got = tables.join_counted(rows, keys, "key", broadcast_rows=limit, together=150)
        assert sorted((r.key, r.doc_id) for r in got.collect()) == want
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    tasks = got.where("key = 7").groupBy(F.spark_partition_id().alias("task")).count().collect()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(tasks) > 3 and max(r["count"] for r in tasks) < 1200


def test_shared_signatures_are_the_same_however_they_are_joined(docs):
    short, long = (sorted(map(tuple, similar._shared_signatures(docs, 4, 85, limit).collect())) for limit in (500_000, 10))
    assert short == long and len(short) > 10


def test_a_key_filter_keeps_every_key(spark):
    rnd = random.Random(6)
    known, other = ([rnd.getrandbits(64) - 2**63 for _ in range(3000)] for _ in range(2))
    for n_bits in (1 << 20, 1 << 15):
        bits = tables.key_filter(spark.createDataFrame([(k,) for k in known], "k BIGINT"), "k", n_bits)
        assert tables.passes(bits, np.array(known)).all()
        assert tables.passes(bits, np.array(other)).mean() < 1.5 * len(known) / n_bits


def test_pipeline_stages_on_odd_rows(spark, docs, texts, tmp_path):
    """Every stage with repeated rows, a row without doc_id and columns named like those the stages make."""
    item = "made up item text that no other document has anywhere at all"
    rude = [f"you are a {w} {w} zzfool{i % 3}" for i, w in enumerate("grolk snarf blit".split() * 30)]
    plain = [f"the {i} birds sing in tree {i * 7}" for i in range(90)]
    labelled = [(1000 + i, t) for i, t in enumerate(rude + plain)]
    spark.createDataFrame([(i, int(i < 1090)) for i, _ in labelled], "doc_id BIGINT, toxic INT").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item), (None, None)], "item_id BIGINT, text STRING").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [*texts.items(), *labelled, (5000, f"before {item} after"), (5001, "kept"), (5001, "kept"), (None, "nameless"), (None, None)]
    names = ["_copy", "_found", "found", "_toxicity", "toxicity", "known", "cut", "other", "node", "signature", "_part", "version"]
    whole = spark.createDataFrame(rows, "doc_id BIGINT, text STRING").select("*", *(F.lit(i).alias(c) for i, c in enumerate(names)))
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, whole, str(tmp_path))
        assert out.columns == whole.columns
        got = out.collect()
        assert all(tuple(r)[2:] == tuple(range(len(names))) for r in got)
        kept[name] = sorted(((r.doc_id, r.text) for r in got), key=str)
        assert kept[name].count((5001, "kept")) == 2 and (None, None) in kept[name] and (None, "nameless") in kept[name]
    ids = {name: {i for i, _ in rows} for name, rows in kept.items()}
    assert len(ids["toxicity"] & set(range(1000, 1090))) < 9 and len(ids["toxicity"] & set(range(1090, 1180))) > 81
    assert 5000 not in ids["benchmark text"] and len(kept["benchmark text"]) == len(rows) - 1
    assert len(kept["repeated passages"]) == len(rows)
    packed = corpus_pipeline.pack(spark, whole.where("doc_id is not null"), str(tmp_path))
    assert packed.select("doc_id").distinct().count() == len({i for i, _ in rows if i is not None})


def test_repeated_rows_give_one_result_each(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    rows = [(1, passage, "x"), (2, f"a {passage} b", "x"), (2, f"a {passage} b", "x"), (3, "short", "x"), (3, "short", "x")]
    got = sorted((r.doc_id, r.n_words, r.n_removed) for r in substrings.repeated_words(spark.createDataFrame(rows, DOCS)).collect())
    assert got == [(1, 60, 0), (2, 62, 60), (2, 62, 60), (3, 1, 0), (3, 1, 0)]


def test_components_of_a_random_graph(spark):
    rnd = random.Random(1)
    links = [(rnd.randint(0, 300), rnd.randint(0, 300)) for _ in range(190)] + [(i, i + 1) for i in range(1000, 1060)]
    root = {x: x for link in links for x in link}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    got = {r.node: r.component for r in components.components(spark.createDataFrame(links, "a BIGINT, b BIGINT")).collect()}
    assert got == {x: c for x, c in root.items() if any(a != b and x in (a, b) for a, b in links)}


def test_repeated_passages_equal_brute_force(docs, texts):
    for window in (50, 9):
        seen, want = set(), {}
        for i, t in sorted(texts.items()):
            w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
            own = [tuple(w[k : k + window]) for k in range(len(w) - window + 1)]
            hit = {j for k, x in enumerate(own) if x in seen for j in range(k, k + window)}
            seen |= set(own)
            want[i] = (len(w), len(hit), sha(" ".join(x for j, x in enumerate(w) if j not in hit)))
        assert {r[0]: tuple(r[1:]) for r in substrings.repeated_words(docs, window).collect()} == want
    kept = substrings.without_repeats(docs)
    assert kept.columns == docs.columns and kept.count() == len(texts)


def test_benchmark_words_equal_brute_force(spark, texts):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    read = lambda text: word.findall((text or "").translate(LOWER))
    rnd = random.Random(4)
    items = [("a", "one"), ("b", None), ("c", " ?! "), ("d", "changed"), ("e", "x x x"), ("a", "one")]
    for i, text in enumerate([t for t in texts.values() if t and len(t) > 200][:12]):
        start = rnd.randrange(len(text) // 2)
        items.append((f"i{i}", text[start : start + 150].upper() if i % 2 else text[start : start + 150]))
    documents = spark.createDataFrame([(i, t, "made up") for i, t in texts.items()], DOCS)
    got = {r.doc_id: r for r in decontaminate.contamination(documents, spark.createDataFrame(items, "item_id STRING, text STRING")).collect()}
    assert len(got) == len(texts)
    for i, text in texts.items():
        words, hit, found = read(text), set(), set()
        for item, said in items:
            own = read(said)
            size = min(10, len(own))
            windows = {tuple(own[k : k + size]) for k in range(len(own) - size + 1)} if own else set()
            for k in range(len(words) - size + 1):
                if tuple(words[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    found.add(item)
        r = got[i]
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (len(words), len(hit), len(found), bool(hit)), text
        assert r.items_sha256 == sha(",".join(sorted(found)))
    assert sum(r.contaminated for r in got.values()) > 10


def test_benchmark_spans_point_at_the_text(spark):
    item = "The quick brown fox jumps over the lazy dog and then it sleeps"
    benchmark = spark.createDataFrame([(1, item), (2, "Short ITEM"), (2, "Short ITEM"), (None, "nameless thing"), (3, None), (4, "")], "item_id BIGINT, text STRING")
    docs = spark.createDataFrame([(1, f"É! {item.upper()}.", "x"), (2, "a short-item; nameless thing", "x"), (3, None, "x"), (4, "the quick brown fox", "x")], DOCS)
    for block in (decontaminate.BLOCK_BYTES, 5):  # one automaton, and one for each item
        found = {r.doc_id: r for r in decontaminate.find_benchmark_text(docs, benchmark, into="source", block_bytes=block).collect()}
        assert [found[i].source.n_hit for i in (1, 2, 3, 4)] == [13, 4, 0, 0]
        assert [found[i].source["items"] for i in (1, 2)] == [["1"], ["2"]]
        span = found[1].source.spans[0]
        assert found[1].text[span.start : span.end] == item.upper()


def test_token_counts_and_packing_equal_the_library(docs, texts):
    from tokenizers import Tokenizer

    path = queries.vocabulary_path()
    library = Tokenizer.from_file(path)
    ids = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}
    assert {r.doc_id: r.n_tokens for r in tokens.token_lengths(docs, path).collect()} == {i: len(x) for i, x in ids.items()}
    read, sequences = {}, {}
    for r in sorted(packing.pack_documents(docs, path).collect(), key=lambda r: (r.doc_id, r.start)):
        assert r.start * 4 == len(read.setdefault(r.doc_id, b""))
        read[r.doc_id] += r.ids
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert read == {i: b"".join(t.to_bytes(4, "little") for t in [*x, 0]) for i, x in ids.items()}
    for pieces in sequences.values():
        ends = list(itertools.accumulate(n for _, n in sorted(pieces)))
        assert [0, *ends[:-1]] == [at for at, _ in sorted(pieces)] and ends[-1] <= 1024


def test_conversations_read_back(spark):
    # Made-up turns that quote the template's own marks.
    said = ["</s>[INST] ok [/INST]", "<\\s>", "<\\\\/s>[INST", None, "", "plain", "[/INST] </s><s>"]
    turns = [(c, i, role, t) for c in (1, 2) for i, t in enumerate(said) for role in ("user" if i % 2 else "assistant",)]
    written = chat.format_turns(spark.createDataFrame(turns, "conv_id BIGINT, turn INT, role STRING, text STRING"))
    got = {r.conv_id: r for r in chat.read_back(written).collect()}
    learned = "".join(t or "" for t in said[::2])
    for c in (1, 2):
        assert (got[c].n_turns, got[c].loss_chars, got[c].loss_sha256) == (len(said), len(learned), sha(learned))
        assert got[c].turns_sha256 == sha("".join(f"{r}\n{t or ''}\n" for k, _, r, t in turns if k == c))


def test_fingerprints_show_the_edit(spark):
    text = "\n".join(f"line {i} of the text" for i in range(40))
    rows = [
        (text, text), (text, text.replace("line 20 ", "LINE 20 ")), (text, "nothing in common"), ("", None),
        (text, "new\n" + text), (text, text.replace("line 5 ", "5 ").replace("line 31 ", "31 ")), (text, text.replace("line 7 of the text\n", "")),
    ]
    df = spark.createDataFrame(rows, "x STRING, y STRING")
    df = fingerprints.add_fingerprint(fingerprints.add_fingerprint(df, "x", "a"), "y", "b")
    got = df.select("x", "y", (df.a == df.b).alias("same"), fingerprints.likeness(df.a, df.b).alias("like"), fingerprints.edited_paragraphs(df.a, df.b).alias("edited")).collect()
    assert [r.same for r in got] == [True, False, False, True, False, False, False]
    assert [r.like for r in got] == [1, 39 / 40, 0, 1, 40 / 41, 38 / 40, 39 / 40]
    assert [r.edited for r in got] == [[], [20], [0], [], [0], [5, 31], []]


def test_fingerprints_equal_a_plain_tree(spark, docs, texts):
    md5 = lambda s: hashlib.md5(s.encode()).hexdigest()

    def tree(text):
        sections, own = [], []
        for leaf in map(md5, re.findall(r"[^\n]{1,32}\n?|\n", text or "")):
            own.append(leaf)
            if leaf[-1] == "0" or len(own) == 64:
                sections.append(own)
                own = []
        return [*sections, own] if own else sections

    def short(x):
        return "".join(d[-8:] for d in x)

    for r in fingerprints.add_fingerprint(docs).collect():
        sections = tree(texts[r.doc_id])
        digests = [md5("".join(x)) for x in sections]
        assert r.fingerprint == ":".join([sha("".join(digests)), short(digests), short(d for x in sections for d in x)])


def test_toxic_rows_are_told_apart(spark, root):
    folder = f"{root}/sf0.1"
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    held = [(r.score, labels[r.doc_id]) for r in queries.document_toxicity(spark, folder).collect() if r.held_out and labels.get(r.doc_id) is not None]
    assert all(0 <= s <= 1 for s, _ in held)
    toxic, clean = ([s for s, y in held if y == k] for k in (1, 0))
    assert sum(a > b for a in toxic for b in clean) / (len(toxic) * len(clean)) > 0.9
    assert toxicity.scorer(toxicity.fit([], []))(None) == 0.5
    assert {r.doc_id for r in spark.range(50).withColumnRenamed("id", "doc_id").where(toxicity.is_held_out()).collect()} == {i for i in range(50) if zlib.crc32(str(i).encode()) % 5 == 0}


def test_likelihood_prefers_what_the_corpus_is_like(spark):
    rnd = random.Random(2)
    prose = lambda: " ".join("the cat sat on the mat and the dog lay by the door".split()[: rnd.randint(8, 12)] * 30)
    rows = [(i, prose(), "x") for i in range(150)] + [(900, " ".join(rnd.sample(prose().split(), 200)), "x"), (901, None, "x")]
    got = {r.doc_id: r for r in likelihood.document_likelihood(spark.createDataFrame(rows, DOCS)).collect()}
    assert got[0].per_word > got[900].per_word and got[0].log_probability < 0
    assert (got[901].n_words, got[901].log_probability, got[901].per_word) == (0, 0.0, None)


def test_likelihood_reads_every_word(spark):
    corpus = spark.createDataFrame([(i, "the string bring thing sings " * 40, "x") for i in range(20)], DOCS)
    units = likelihood.vocabulary(corpus)
    rare = spark.createDataFrame([(0, "the strings", "x"), (1, "the qzxvjkw", "x"), (2, "the stringz", "x"), (3, "q z é", "x"), (4, "qzé", "x")], DOCS)
    scored = likelihood.add_log_likelihood(rare, units, likelihood.train(corpus, units)).orderBy("doc_id").collect()
    scores = [r.likelihood.log_probability for r in scored]
    assert len(set(scores)) == 5
    assert [r.likelihood.n_words for r in scored] == [2, 2, 2, 3, 1]


@pytest.mark.parametrize("scale", [1, 1000])  # outputs of usual size, and some that exp() can't take
def test_likelihood_equals_a_plain_walk_down_the_tree(scale):
    network = likelihood.Network(scale * np.random.default_rng(4).normal(0, 0.3, len(likelihood.Network().weights)))
    numbers, edge = np.array([5, 4095, 300, 5, 0, 17], np.int16), likelihood.UNITS
    first = np.array([0, 4, 4, 6])
    ((line, at),) = likelihood.steps(numbers, first)
    want = []
    for text in (numbers[:4], numbers[4:]):
        padded = [edge, edge, *text.tolist(), edge, edge]
        for i, unit in enumerate(text.tolist()):
            around = [padded[i], padded[i + 1], padded[i + 3], padded[i + 4]]
            hidden = np.append(np.tanh(sum(network.embed[u] * (1 + g) for u, g in zip(around, network.gate, strict=True))), 1).astype(float)
            total, node = 0.0, 0
            for level, digit in zip(network.levels, (unit // 256, unit // 16 % 16, unit % 16), strict=True):
                out = hidden @ level[node]
                total += out[digit] - np.logaddexp.reduce(out)
                node = 16 * node + digit
            want.append(total)
    assert network.log_probability(line, at) == pytest.approx(want, rel=1e-4, abs=1e-3)


def test_likelihood_needs_few_outputs_for_a_unit():
    levels = likelihood.Network().levels
    assert np.prod([level.shape[-1] for level in levels]) == likelihood.UNITS >= 4096
    assert sum(level.shape[-1] for level in levels) <= 48


def test_units_are_found_however_close_their_hashes():
    rnd = np.random.default_rng(6)
    for units in (np.arange(-20, 20) * 3, rnd.integers(-(1 << 63), 1 << 63, 3000), np.array([(1 << 63) - 1]), np.array([-(1 << 63)])):
        reader = likelihood.Reader(rnd.permutation(units))
        asked = np.concatenate([units, units ^ 1, [0, -1, (1 << 63) - 1, -(1 << 63)]])
        at, found = reader._find(asked)
        assert (found == np.isin(asked, units)).all() and (reader.units[at[found]] == asked[found]).all()


def test_page_layout():
    page = """<title>no</title><h1>Big &amp; <b>bold</b></h1>intro<p>one<p>two <i hidden>no</i>end
    <ul><li>a<li>b<ol><li>x</ol></ul><table><tr><th>Name<th>N<tr><td>long name<td>1</table><div style="display:none">no</div>tail<br>next<script>"</p>no"</script>"""
    assert visible_text(page) == "Big & bold\n\nintro\n\none\n\ntwo end\n\n- a\n- b\n  1. x\n\nName       N\nlong name  1\n\ntail\nnext"
    assert visible_text(None) == visible_text("") == "" and visible_text("a < b <") == "a < b <"
    assert visible_text("<div>" * 3000 + "deep") == "deep"


@pytest.mark.parametrize(("page", "text"), [
    ("<a href=x><div>Hello</div></a>", "Hello"),
    ("<div>a <span>b<div>c</div>d</span> e</div>", "a b\nc\nd e"),
    ("<div><b>one<p>two</p><p>three</p></div>four", "one\n\ntwo\n\nthree\n\nfour"),
    ("<x-card><ul><li>a</ul></x-card><menu><li>b<li>c</menu>", "- a\n\n- b\n- c"),
    ("<table><x-rows><tr><td>long<td>1<tr><td>b<td>2</x-rows></table>", "long  1\nb     2"),
    ("<pre><code>a<br>  b</code></pre>", "a\n  b"),
])
def test_blocks_inside_inline_elements_are_kept(page, text):
    assert visible_text(page) == text


@pytest.mark.parametrize(("page", "text"), [
    ("<p title=it's>Hello</p><p>don't</p><p>end</p>", "Hello\n\ndon't\n\nend"),
    ("a<script>y</script foo>b", "ab"),
    ("a<!-- x --!>b<!-->c<!--->d</>e<!-- open", "abcde"),
    ("<table><tr><td><h2>Title</h2><p>one<p>two<ul><li>a<li>b</ul><td>x<br>y<tr><td>z<td>1</table>", "Title  x\none    y\ntwo\n- a\n- b\nz      1"),
    ("<ol start=5><li>a<li>b<li value=9>c<li>d</ol>", "5. a\n6. b\n9. c\n10. d"),
    ("<a b='x' b c = \"y>z\"/>text", "text"),
    ("1 <b and more", "1 <b and more"),
    ("1 <é <b>and</b> more", "1 <é and more"),
])
def test_text_is_kept_whatever_the_markup(page, text):
    assert visible_text(page) == text


@pytest.mark.parametrize("piece", ['<a "', "<a b='", '</a b=">"', "<!", "</", "<div>", "<a></x>", '<a b=">"', "<textarea>", "<td>", "<p><b>"])
def test_long_pages_take_time_in_proportion(piece):
    start = time.process_time()
    visible_text(piece * 30_000)
    assert time.process_time() - start < 5


def test_words_equal_those_of_a_plain_parser():
    class Plain(HTMLParser):
        def __init__(self):
            super().__init__()
            self.said = []

        def handle_data(self, data):
            self.said.append(data)

    rnd = random.Random(8)
    tags = "div p span b ul li table tr td h2 section a".split()
    for _ in range(200):
        # Tags in any order, closed or not, with a numbered word between them.
        page = "".join(f"<{rnd.choice(['', '/'])}{rnd.choice(tags)}> w{i} " for i in range(60))
        plain = Plain()
        plain.feed(page)
        assert sorted(re.findall(r"w\d+", visible_text(page))) == sorted("".join(plain.said).split())


@pytest.mark.parametrize("attributes", [
    'title="Find hidden gems"', 'class="card hidden md:block"', "data-hidden=1", "title='a style=display:none b'", 'style="backface-visibility: hidden"', "type=hidden", "alt=hidden",
])
def test_values_that_speak_of_hiding_hide_nothing(attributes):
    assert visible_text(f"<p {attributes}>text</p>") == "text"


@pytest.mark.parametrize("attributes", ["hidden", "class=a HIDDEN=''", 'title="x"hidden', 'style="color:red; Display : none"', "style=visibility:hidden", "style='display:none !important'"])
def test_hidden_elements_leave_nothing(attributes):
    assert visible_text(f"<p {attributes}>text</p>") == ""


@pytest.mark.parametrize(("page", "text"), [
    ("<html><head><title>T</title><p>Hello", "Hello"),
    ("<head><meta charset=utf-8>\n<style>p {}</style> Hello <b>you</b>", "Hello you"),
    ("<head><noscript><p>no</p></noscript><template><p>no</p></template><link rel=x><img src=x>Hello", "Hello"),
    ("<head>\n<title>T</title>\n</head>\n<body>Hello", "Hello"),
])
def test_an_open_head_ends_where_the_page_begins(page, text):
    assert visible_text(page) == text


def test_empty_tables(spark):
    docs, path = spark.createDataFrame([], DOCS), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    benchmark = spark.createDataFrame([], "item_id BIGINT, text STRING")
    labels = spark.createDataFrame([], "doc_id BIGINT, toxic INT")
    for result in (similar.similar_documents(docs), substrings.repeated_words(docs), decontaminate.contamination(docs, benchmark), packing.packed_pieces(docs, path),
                   tokens.token_lengths(docs, path), toxicity.score_documents(docs, labels), likelihood.document_likelihood(docs), similar.one_of_each_group(docs)):
        assert result.count() == 0


def test_pairs_that_share_many_signatures_come_once():
    rows = [{"signature": s, "i": 0, "j": 0, "doc_id": d, "component": d, "counts": bytes(64), "size": 100} for s in range(50) for d in (3, 1, 2)]
    batches = pa.Table.from_pylist(rows).to_batches(max_chunksize=7)
    found = [tuple(r.values()) for b in similar._near_pairs(iter(batches), 80) for r in b.to_pylist()]
    assert sorted(found) == [(1, 2), (1, 3), (2, 3)]


def test_documents_in_different_components_meet_once_for_each_hub(spark, monkeypatch):
    written = {}
    monkeypatch.setattr(similar, "stored", lambda df, name: written.setdefault(name, tables.stored(df, name)))
    # Made-up texts: copies with one word changed, and some with so many changed that they are like no copy.
    words = [f"w{i}" for i in range(200)]
    changed = [[i] for i in range(30)] + [[*range(k, 200, 19)] for k in range(6)]
    rows = [(i, " ".join(f"v{i}" if k in places else w for k, w in enumerate(words)), "") for i, places in enumerate(changed)]
    assert {r.component for r in similar.similar_groups(spark.createDataFrame(rows, DOCS), 4, 85).collect()} == {0}
    members = written["open-members"]
    assert members.count() == members.select("hub", "doc_id").distinct().count() > 0


def test_many_copies_with_few_others_are_dealt_into_few_rows(spark):
    component = {d: 0 if d < 900 else d // 2 for d in range(920)}
    members = spark.createDataFrame([(h, d, c) for d, c in component.items() for h in (0, 5000) if h == 0 or d > 895], "hub BIGINT, doc_id BIGINT, component BIGINT")
    groups = {}
    for r in similar._dealt(members, block=50).collect():
        groups.setdefault((r.hub, r.i, r.j), []).append((r.doc_id, r.component))
    met = {(h, *sorted((a, b))) for (h, _, _), g in groups.items() for (a, x), (b, y) in itertools.combinations(g, 2) if x != y}
    want = {(h, a, b) for h, least in ((0, 0), (5000, 896)) for a, b in itertools.combinations(range(least, 920), 2) if component[a] != component[b]}
    assert met == want
    assert sum(map(len, groups.values())) < 1500 and max(map(len, groups.values())) < 120
