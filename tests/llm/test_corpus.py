"""Near duplicates, near vectors, secrets, mixing, URL rules and main text against plain versions."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from roastery.llm import main_text, mixing, near_duplicates, near_vectors, repetition, secrets, url_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reached(n, pairs):
    root = list(range(n))
    for _ in range(n):
        before = list(root)
        for i, j in pairs:
            root[i] = root[j] = min(root[i], root[j])
        if root == before:
            break
    return root


def groups(rows, pairs):
    """Smallest id reachable from each row."""
    root = reached(len(rows), pairs)
    least = {}
    for r, i in zip(root, rows, strict=True):
        if i is not None:
            least[r] = min(least.get(r, i), i)
    return [least.get(r) for r in root]


def test_near_duplicates_match_all_pairs(documents, odd_documents):
    rng = random.Random(5)
    base = [f"w{rng.randint(0, 60)}" for _ in range(80)]
    rows = [(r.doc_id, r.text, r.lang, r.source) for r in odd_documents.collect()]
    for i in range(20, 90):
        own = [w if rng.random() > 0.04 else f"x{i}" for w in base]
        rows.append((i, " ".join(own), "en", "a"))
    docs = documents(rows)
    sets = []
    for _, text, _, _ in rows:
        own = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append(set(zip(own, own[1:])) if len(own) > 1 else {(w,) for w in own})
    pairs = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
             if a and b and 100 * len(a & b) >= 80 * len(a | b)]
    want = Counter(zip([r[0] for r in rows], map(len, sets), groups([r[0] for r in rows], pairs), strict=True))
    for part in (2048, 8):  # the second splits the large buckets
        found = near_duplicates.find_near_duplicates(docs, part).collect()
        assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == want
        assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    left = near_duplicates.one_of_each(docs)
    assert left.columns == docs.columns
    n_groups = len(set(reached(len(rows), pairs)[i] for i, s in enumerate(sets) if s))
    assert left.count() == n_groups + sum(not s for s in sets)


def test_pipeline_keeps_documents_with_scattered_changes(spark, documents):
    own = [f"w{i}" for i in range(200)]
    changed = [f"x{i}" if i % 25 == 12 else w for i, w in enumerate(own)]
    docs = documents([(i, " ".join(words), "en", "a") for i, words in enumerate([own, changed, [*own, "end"]])])
    assert {r.doc_id for r in corpus_pipeline.near_duplicates(spark, docs, "").collect()} == {0, 1}
    sizes = [len(near_duplicates.shingle_set(t, 5)) for t in (None, "a", "a b c", "a b c d e", "a b c d e f")]
    assert sizes == [0, 1, 1, 1, 2]


def test_members_of_a_hot_bucket_meet_in_small_groups(spark):
    linked = {i: 0 if i < 500 else 500 if i < 800 else i for i in range(2000)}
    members = spark.createDataFrame([(1, 2000, i, c) for i, c in linked.items()],
                                    "bucket long, size long, node long, component long")
    groups, met = {}, np.zeros((2000, 2000), bool)
    for m in near_duplicates.second_meetings(members, 200).collect():
        groups.setdefault(m.part, []).append((m.node, m.done))
    for group in groups.values():
        nodes, done = map(np.array, zip(*group, strict=True))
        assert len(nodes) < 3 * 200
        met[np.ix_(nodes, nodes)] |= ~done[:, None] & ~done if not done.any() else done[:, None] != done
    apart = np.arange(2000) >= 500
    assert met[apart].all() and met[:, apart].all()


def test_near_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal(16)
    rows = [(i, (base + rng.standard_normal(16) * 0.28).tolist(), 1) for i in range(150)]
    rows += [(i, rng.standard_normal(16).tolist(), i % 2) for i in range(200, 260)]
    rows += [(300, base.tolist(), None), (301, None, 1), (302, [0.0] * 16, 1), (303, [float("nan")] * 16, 1),
             (304, [1.0, None], 1), (305, [], 1), (306, [1.0, 2.0], 1), (None, base.tolist(), 1), rows[0], rows[0]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    rows = [tuple(r) for r in table.collect()]

    def linked(a, b):
        if a[2] is None or a[2] != b[2] or not a[1] or not b[1] or len(a[1]) != len(b[1]):
            return False
        if None in a[1] or None in b[1]:
            return False
        x, y = np.array(a[1]), np.array(b[1])
        return bool(np.isfinite(x).all() and np.isfinite(y).all() and x.any() and y.any()
                    and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.93)

    pairs = [(i, j) for i in range(len(rows)) for j in range(i) if linked(rows[i], rows[j])]
    n = Counter(i for pair in pairs for i in pair)
    ids = [r[0] for r in rows]
    want = Counter(zip(ids, [n[i] for i in range(len(rows))], groups(ids, pairs), strict=True))
    for part in (2048, 16):
        found = near_vectors.find_near_vectors(table, part).collect()
        assert Counter((r.vec_id, r.n_links, r.component_id) for r in found) == want


def test_secrets_are_located_and_judged_by_owners(documents):
    # All credentials here are made up for the test.
    copied, own = "0123456789abcdef01234567", "fedcba98fedcba98fedcba98"
    live = "Ab3" + "xY9" * 9
    docs = documents([
        (1, f"é😀 Token = '{own}' x", "en", "a"), (2, f"secret:{copied}", "en", "a"), (3, f"{copied}!", "en", "b"),
        (4, f"pwd {copied}", "en", "c"), (5, "password: ab, api_key=abcdef", "en", "a"), (6, None, None, None),
        (7, "AKIA" + "B" * 16 + " AKIAB", "en", "a"), (8, f"key {live} end", "en", "a"), (8, f"key {live} end", "en", "a")])
    found = secrets.scan_secrets(docs).select(
        "doc_id", secrets.listed(F.col("base")).alias("base"), secrets.listed(F.col("spans")).alias("all"),
        "n_live", "n_copied")
    got = {r.doc_id: tuple(r)[1:] for r in found.collect()}
    assert found.count() == 9
    assert got[1] == ("assign:3:36,hex:12:36", "assign:3:36,hex:12:36", 2, 0)
    assert got[2][2:] == (0, 2) and got[3][0] == "hex:0:24"
    assert got[5][0] == "assign:14:28" and got[6] == ("", "", 0, 0) and got[7][0] == "access:0:20"
    assert got[8] == ("", "random:4:34", 1, 0)
    masked = {r.doc_id: r.text for r in secrets.without_secrets(docs).collect()}
    assert masked[1] == "é😀 [secret]' x" and masked[5] == "password: ab, [secret]" and masked[6] is None


def test_values_in_very_many_documents_of_one_owner_are_examples(documents):
    # Both keys are made up for the test.
    copied, live = "Ab3" + "xY9" * 9, "Cd4" + "zW8" * 9
    docs = documents([*((i, f"key {copied} {i}", "en", "a") for i in range(100)), (100, f"key {live}", "en", "a")])
    found = {r.doc_id: (r.n_live, r.n_copied, len(r.spans)) for r in secrets.scan_secrets(docs).collect()}
    assert found[0] == (0, 1, 0) and found[100] == (1, 0, 1)


def test_mix_meets_targets_and_repeats_at_most_twice(documents):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randint(0, 50), "en", rng.choice(["a", "b", "b", "c", None])) for i in range(400)]
    docs = documents([*rows, *rows[:3], (None, None, None, None)])
    found = mixing.mix(docs, F.array("source")).collect()
    taken, targets = Counter(), {}
    for r in found:
        assert 0 <= r.taken <= 2 * r.size
        taken[r.targets[0]] += r.taken
        targets[r.targets[0]] = r.source_sizes[0]
    assert len(found) == 404
    assert all(abs(n - target) <= 3 and target <= 2 * targets[target] for target, n in taken.items())
    assert abs(sum(taken.values()) - 1.5 * sum(r.size for r in found)) <= 8
    mixed = mixing.mixed_documents(docs, F.array("source"))
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(mixing.word_count(F.col("text")))).first()[0] == sum(taken.values())


def test_mix_takes_whole_documents(documents):
    text = " ".join(f"w{i}" for i in range(10))
    docs = documents([(i, text, "en", "b" if i % 4 else "a") for i in range(12_000)])
    taken = mixing.mixed_documents(docs, F.array("source"))
    assert {r.text for r in taken.select("text").distinct().collect()} == {text}
    sums = {r.targets[0]: r.n for r in mixing.mix(docs, F.array("source")).groupBy("targets")
            .agg(F.sum("taken").alias("n")).collect()}
    assert len(sums) == 2 and all(abs(n - target) <= 5 for target, n in sums.items())
    # One long document is most of its source, so it alone is cut.
    docs = documents([(0, text * 500, "en", "a"), *((i, text, "en", "b") for i in range(1, 200))])
    cut = [r for r in mixing.mix(docs, F.array("source")).collect() if r.taken % r.size]
    assert len(cut) <= 2


def test_mix_of_very_many_sources(documents):
    found = mixing.mix(documents([(i, "w " * (1 + i % 5), "en", f"s{i}") for i in range(25_000)]), F.array("source")).collect()
    assert len(found) == 25_000 and all(abs(r.taken - r.targets[0]) <= 1 and r.taken <= 2 * r.size for r in found)


def test_flow_sends_shared_documents_where_they_are_needed():
    # Pattern 1 belongs to both sources; source 0 can also use pattern 0, so pattern 1 serves source 1.
    assert mixing.route([10, 10], [[0], [0, 1]], [10, 10], 2) == [10, 10]
    assert mixing.route([10, 10], [[0], [0, 1]], [5, 20], 2) == [5, 20]
    assert mixing.share_out(30, [3, 1, 2], [4, 100, 100]) == [4, 26 / 3, 52 / 3]


def test_url_rules(spark):
    urls = ["http://A.Example.org/es/1?x", "http://example.org/en/12", "http://example.org/en/2", "x://notcom/de/",
            "http://w.com/de/1#a", "http://w.com/fr/", "http://w.com", "no url", None, "http://badexample.org/es/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("start", F.lit(1))
    found = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, url_rules.rule_table(spark)).collect()}
    assert found == {
        0: ("example.org/es/", "block"), 1: ("example.org/en/1", "block"), 2: ("org/", "allow"), 3: (None, "allow"),
        4: ("com/de/", "block"), 5: ("com/fr/", "allow"), 6: (None, "allow"), 7: (None, "allow"), 8: (None, "allow"),
        9: ("org/", "allow")}


def test_main_text_leaves_out_everything_around_the_article(spark):
    page = """<html><body><header><h1>Site</h1></header><div class="cookie-notice">We use cookies</div><div class="wrap">
    <div class="sidebar">x <a href=#>link</a></div><div class="post-12 content"><h2>T&eacute;st</h2><p>Hello <b>wor</b>ld,
    this is   text.<p>Second &amp; last<ul><li>one<li>two</ul><div class="ad">buy</div><form><p>sub</form>
    <script>x<p></script></div><section id="comments"><p>A long comment of a reader that goes on and on.</p></section></div>"""
    rows = [(1, "http://a.com/1", page), (1, "http://a.com/1", page), (2, None, None), (3, "http://a.com/3", ""),
            (4, "http://b.com/", "plain text"), (5, "http://a.com/5", "<p>cut <")]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = {r.page_id: r.text for r in found}
    assert len(found) == 6 and texts[1] == "Tést Hello world, this is text. Second & last one two"
    assert texts[2] == texts[3] == "" and texts[4] == "plain text" and texts[5].startswith("cut")
    assert all(r.n_chars == len(r.text) for r in found)


def test_main_text_is_the_whole_article_and_not_only_its_longest_part():
    lead, part = "lead " * 60, "part " * 400

    def text(html):
        [(path, _), *_] = main_text.votes(html)
        return main_text.text_at(html, path).split()

    sections = f"<section><p>{part}</p></section>" * 2
    assert text(f"<body><article><h1>Title</h1><p>{lead}</p>{sections}</article><p>x</p>") == (
        ["Title"] + ["lead"] * 60 + ["part"] * 800)
    menu = "<div class=top><ul><li><a href=/a>One</a><li><a href=/b>Two</a></ul></div>"
    assert text(f"<body>{menu}<div><h1><a href=/>Title</a></h1><div class=entry-content>{part}</div></div>") == (
        ["Title"] + ["part"] * 400)
    assert text(f"<body>{menu}<div class=intro>{lead}</div><div class=body>{part}</div><div class=more>end</div>") == (
        ["lead"] * 60 + ["part"] * 400 + ["end"])
    assert text(f"<main><h1>Title</h1><article class=a>{part}</article><article class=b>{lead}</article></main>") == (
        ["Title"] + ["part"] * 400 + ["lead"] * 60)


def test_main_text_survives_layout_classes_and_omitted_end_tags():
    def text(html):
        return main_text.text_at(html, None)

    assert text("<html class='has-cookie-notice'><body class='home no-sidebar'><p>Hello") == "Hello"
    assert text("<div class='wrap with-sidebar'><p>Hello</p><div class='left sidebar'>x</div></div>") == "Hello"
    assert text("<div class='content-sidebar-wrap'><main class='share'>Hello</main><p>x</div>") == "Hello"
    assert text("<div><p class='notice'>x<p>One<p>Two<p class='notice'>x<h2>Three</h2>Four</div>") == "One Two Three Four"
    assert text("<div><ul><li class='ad'>x<ul><li>x<li>x</ul>x<li>One<li class='ad'>x</ul>Two</div>") == "One Two"
    assert text("<table><tr><td class='menu'>x<td>One<tr class='ad'><td>x<tr><td>Two</table>") == "One Two"
    assert text("<head><title>x</title><body><p>One <span class='ad'>x<p>Two") == "One Two"


def test_main_text_keeps_articles_in_wrappers_that_sound_like_boilerplate():
    text, aside = "Plain words of an article. " * 12, "<div class='sidebar'>x</div><div class='ad'>buy</div>"

    def read(html):
        return main_text.text_at(html, None)

    want = text.strip()
    assert read(f"<body>{aside}<div class='elementor-widget elementor-widget-text-editor'><p>{text}</div>") == want
    assert read(f"<body>{aside}<div class='post category-social tag-cookies hentry'><p>{text}</div>") == want
    assert read(f"<body><div class='related-wrap'><p>{text}<div class='notice'>x</div></div>") == want
    assert read(f"<body><article><p>{text}<p class='share-price'>Up 3%</p></article>") == want + " Up 3%"
    bar = "<div class='share'>Share: <a href=/>here</a> <a href=/>there</a></div><div class='widget'><a href=/>Next</a></div>"
    assert read(f"<body><article><p>{text}{bar}</article>") == want
    # Readers can write more than the author.
    assert read(f"<body><article><p>{text}</article><div class='comments'>{text * 20}</div>") == want


def test_main_text_of_very_deep_pages():
    import tracemalloc

    n = 100_000
    tracemalloc.start()
    found = main_text.text_at("".join(f"<div class=c{i % 7}>" for i in range(n)) + "Deep</p>" + "</i></li>" * n, None)
    assert found == "Deep" and tracemalloc.get_traced_memory()[1] < 200 << 20
    tracemalloc.stop()


def plain_secrets(text):
    """Base spans found one by one, as (start, kind number, stop)."""
    found = [(m.start(), 0, m.end()) for m in re.finditer(
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if m.end() - m.start() >= 24]
    return sorted(found)


def test_very_many_secrets_in_one_text(documents):
    # Made-up credentials, some inside others, thousands of them in one text.
    rng = random.Random(9)
    pieces = ["token=abcdef", "password: '0123456789abcdef01234567-0123456789abcdef01234567'", "AKIA" + "Q" * 20, "é😀", " ", "api_key = short",
              "secret:ab", "f" * 30, "\n", "plain"]
    texts = [" ".join(rng.choices(pieces, k=k)) for k in (0, 1, 5, 200, 1000, 20_000)]
    docs = documents([(i, t, "en", "a") for i, t in enumerate(texts)])
    for r in secrets.scan_secrets(docs).collect():
        assert [(s.start, s.kind, s.stop) for s in r.base] == plain_secrets(texts[r.doc_id])
    for r in secrets.without_secrets(docs).collect():
        out, at = [], 0
        for start, _, stop in plain_secrets(texts[r.doc_id]):
            out += [texts[r.doc_id][at:start], "[secret]"] if start >= at else []
            at = max(at, stop)
        assert r.text == "".join(out) + texts[r.doc_id][at:]


def test_stages_keep_columns_of_any_name(spark, documents):
    names = ["text_key", "part", "edge", "passes", "targets", "source_sizes", "taken", "component", "first", "spans", "m", "words"]
    text = " ".join(f"word{i}" for i in range(80)) + " token=abcdef"
    docs = documents([(i, f"{text} {i} {i * 7} {i * 13} " + " ".join(f"x{i}y{j}" for j in range(60)), "en", "a") for i in range(4)])
    docs = docs.select("*", *(F.concat(F.lit(n), "doc_id").alias(n) for n in names))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, "")
        assert left.columns == docs.columns, name
        rows = left.collect()
        assert rows and all(r[n] == f"{n}{r.doc_id}" for r in rows for n in names), name


def test_empty_tables(documents, spark):
    docs = documents([])
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for found in (near_duplicates.find_near_duplicates(docs), near_duplicates.one_of_each(docs),
                  near_vectors.find_near_vectors(vectors), secrets.scan_secrets(docs), secrets.without_secrets(docs),
                  mixing.mix(docs, F.array("source")), mixing.mixed_documents(docs, F.array("source")),
                  repetition.judge_repetition(docs), main_text.extract_main_text(pages),
                  url_rules.judge_urls(pages, url_rules.rule_table(spark))):
        assert found.count() == 0
