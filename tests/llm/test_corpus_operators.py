"""Corpus operators against brute force, exact round trips and held-out labels, on small odd tables.

All texts here are made up for the tests.
"""

import hashlib
import json
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from duebook.llm import archives, block_names, language, mixing, ngram_join, packing, syncmers, tool_calls, toxicity, url_rules
from duebook.operators import graph

SCHEMA = "doc_id long, text string, source string, row string, name string"


def words(seed, n, vocabulary=60):
    return [f"w{x}" for x in np.random.default_rng(seed).integers(0, vocabulary, n)]


def odd_texts():
    base = words(1, 120)
    near = [" ".join(base[:k] + ["new"] + base[k + 1 :]) for k in range(3, 100, 9)]
    return [None, "", " \n ", "one", "One", "one two", "a b c d e", "A b  c\td e", "a b c d e", *near, " ".join(base), " ".join(base), " ".join(words(2, 5000)), "déjà vu 漢字 " * 30]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}" if i % 4 else None, "x", "y") for i, t in enumerate(odd_texts())]
    return spark.createDataFrame([*rows, (None, "a b c d e", "s1", None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def linked(rows, size, percent):
    sets, parent = {}, {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k : k + size]) for k in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
        parent[i] = i

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: (len(sets[i]), root(i)) for i in sets}


@pytest.mark.parametrize("size,percent,tree", [(3, 90, 1500), (5, 80, 4)])
def test_near_duplicates_equal_brute_force(docs, monkeypatch, size, percent, tree):
    monkeypatch.setattr(ngram_join, "TREE_DOCUMENTS", tree)
    monkeypatch.setattr(ngram_join, "SHARED_DOCUMENTS", 2)
    monkeypatch.setattr(ngram_join, "BLOCK_DOCUMENTS", max(1, tree // 2))
    got = ngram_join.near_duplicates(docs, words=size, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == linked(enumerate(odd_texts()), size, percent)
    assert [r.component_id for r in got if r.doc_id is None] == [None]


def test_trees_stay_small_where_passages_chain_small_families(spark, monkeypatch):
    for name, value in (("TREE_DOCUMENTS", 40), ("SHARED_DOCUMENTS", 60), ("BLOCK_DOCUMENTS", 15), ("SAMPLE_COUNT", 10_000)):
        monkeypatch.setattr(ngram_join, name, value)
    long = words(6, 14 * 64, 10**6)
    texts = [" ".join([*long[14 * k : 14 * k + 70], f"copy{c}"]) for k in range(60) for c in range(3)]
    sizes, tree_links = [], ngram_join._tree_links

    def watched(docs, members, *options):
        sizes.append(members.groupBy("cluster", "tree").count().agg(F.max("count")).first()[0])
        return tree_links(docs, members, *options)

    monkeypatch.setattr(ngram_join, "_tree_links", watched)
    got = ngram_join.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == linked(enumerate(texts), 5, 80)
    assert len(sizes) == 2 and sizes[1] <= 60


def test_linked_sets_share_a_key():
    draw, none = np.random.default_rng(3), np.zeros(0, dtype=np.uint64)
    for n in [*range(5, 60), 300, 2000]:
        one = np.unique(draw.integers(0, 1 << 63, n).astype(np.uint64))
        two = np.unique(np.concatenate([one[draw.permutation(len(one))[len(one) // 10 :]], draw.integers(0, 1 << 63, n // 12).astype(np.uint64)]))
        both = len(np.intersect1d(one, two))
        if 100 * both >= 80 * (len(one) + len(two) - both) and not np.array_equal(one, two):
            for common in (none, np.sort(one)):
                keys = [ngram_join.candidate_keys(s, 80, common, np.ones(len(common), int)) for s in (one, two)]
                assert len(np.intersect1d(*keys))


def test_sets_without_partners_have_no_links():
    draw = np.random.default_rng(5)
    sets = [np.unique(draw.integers(0, 40, n).astype(np.uint64)) + np.uint64(25 * (n % 7)) for n in range(1, 60)]
    may = ngram_join.may_link(sets, 80)
    for i, one in enumerate(sets):
        for two in sets[:i] + sets[i + 1 :]:
            both = len(np.intersect1d(one, two))
            assert may[i] or 100 * both < 80 * (len(one) + len(two) - both)
    assert not ngram_join.may_link([np.arange(5, dtype=np.uint64), np.arange(4, 9, dtype=np.uint64)], 80).any()


def test_components(spark):
    links = spark.createDataFrame([(1, 2), (2, 3), (9, 3), (7, 8), (5, 5)], "a long, b long")
    assert {tuple(r) for r in graph.components(links).collect()} == {(1, 1), (2, 1), (3, 1), (9, 1), (7, 7), (8, 7)}


@pytest.mark.parametrize("options", [{}, {"block_characters": 7}, {"block_characters": 7, "look_up": lambda c: F.length(c).cast("long")}])
def test_exact_duplicates(docs, options):
    groups = {}
    for i, text in [*enumerate(odd_texts()), (None, "a b c d e")]:
        groups.setdefault(re.sub("[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    want = {(i, min(x for x in ids if x is not None), len(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    got = block_names.exact_duplicates(docs, **options).collect()
    assert {(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got} == want
    assert sum(r.kept for r in got) == len(groups)


def test_dropping_keeps_one_row_and_all_columns(docs):
    twice = docs.unionByName(docs)
    exact = block_names.drop_exact_duplicates(twice)
    assert exact.columns == docs.columns and exact.count() == len({re.sub(r"\s+", " ", t or "") for t in odd_texts()})
    near = ngram_join.drop_near_duplicates(exact)
    groups = {c for n, c in linked(((r.doc_id, r.text) for r in exact.collect()), 5, 80).values()}
    assert near.columns == docs.columns and near.count() == len(groups)


def test_packing_round_trip(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs.where("doc_id IS NOT NULL"), pool_tokens=3000).collect()
    for i, text in enumerate(odd_texts()):
        own = sorted((r for r in pieces if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in own), dtype="<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
    for s in {r.sequence_id for r in pieces}:
        own = sorted((r for r in pieces if r.sequence_id == s), key=lambda r: r.offset)
        total = sum(r.length for r in own)
        assert total <= 2048 and total & (total - 1) == 0 and own[0].offset == 0


def test_word_tokenizer_at_odd_white_space():
    tokenizer = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    for text in ("", " ", "a ", " a", "a  b", "a \n b\u00a0 c", "don't  stop\n\nnow ", "x\u3000 y"):
        assert tokenizer.encode(text) == tokenizer._ids(text)


def test_mixing_follows_the_target_shares(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "'ten chars.' AS text", "IF(id % 10 = 0, NULL, IF(id % 10 < 8, 'big', 'small')) AS source")
    mixed = mixing.mix_sources(docs, {"big": 1.0, "small": 2.0, None: 1.0}, epochs=2.0)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    for source, share in (("big", 0.25), ("small", 0.5), (None, 0.25)):
        assert abs(counts[source] / 40_000 - share) < 0.02
    # The number of copies has a Poisson distribution: its variance equals its mean.
    copies = docs.where("source = 'small'").join(mixed.groupBy("doc_id").count(), "doc_id", "left").select(F.coalesce("count", F.lit(0)).alias("n"))
    mean, variance = copies.agg(F.avg("n"), F.var_pop("n")).first()
    assert abs(variance / mean - 1) < 0.15


def test_segments_are_maximal():
    # The published example of all maximal scoring subsequences.
    scores = np.array([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5], dtype=float)
    assert toxicity.segments(scores) == [(4.0, 0, 1), (3.0, 2, 3), (7.0, 4, 11)]


def test_toxicity_on_held_out_texts(spark):
    # Invented insults among invented words.
    texts = [(i, " ".join(words(i, 80, 400) + (["zork", "blarg", "zork"] if i % 4 == 0 else [])), int(i % 4 == 0)) for i in range(800)]
    table = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = toxicity.fit(table.where("doc_id < 600"))
    found = {r.doc_id: r for r in toxicity.toxic_passages(table.where("doc_id >= 600"), model).collect()}
    right = sum((r.score >= 0.5) == (i % 4 == 0) for i, r in found.items())
    assert right >= 190
    hit = found[600].passages[0]
    assert texts[600][1].encode()[hit.start : hit.start + hit.length].decode().startswith("zork")


def test_language_on_held_out_rows(spark, medium_dir):
    table = spark.read.parquet(f"{medium_dir}/documents.parquet")
    model = language.fit(table.where("doc_id % 3 != 0"))
    judged = language.identify(table.where("doc_id % 3 = 0"), model).join(table, "doc_id")
    assert judged.where("lang_pred = lang").count() >= 0.95 * judged.count()
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?")], "doc_id long, text string")
    assert {r.lang_pred for r in language.identify(odd, model).collect()} == {"und"}
    code = language.codewords(12)
    assert min((a != b).sum() for i, a in enumerate(code) for b in code[:i]) >= 3


def test_url_rules_equal_brute_force(spark):
    rules = [("org", "/", "allow"), ("a.org", "/x/", "block"), ("a.org", "/x/y", "allow"), ("com", "/de/", "block")]
    urls = [None, "", "a.org/x/", "http://A.org/x/1", "https://w.a.org/x/yy?q#f", "x://ba.org/x/", "x://com/de/1", "x://q.com/de", "x://org", "x://org/?a://b", "http://A.org/x/1"]
    pages = spark.createDataFrame([(i, u, "kept", "old") for i, u in enumerate(urls)], "page_id long, url string, html string, rule string")
    got = {r.page_id: r for r in url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        rest = re.split("[?#]", (url or "").split("://", 1)[1])[0] if "://" in (url or "") else ""
        host, slash, path = rest.partition("/")
        fits = [(len(h + p), h + p, v) for h, p, v in rules if f".{host.lower()}".endswith(f".{h}") and (slash + path).startswith(p)]
        want = max(fits)[1:] if fits else (None, "allow")
        assert (got[i].host, got[i].path, got[i].rule, got[i].verdict, got[i].html) == (host.lower(), slash + path, *want, "kept")


def test_fingerprints(docs):
    got = {r.doc_id: r for r in syncmers.compare_with_edits(docs).collect()}
    texts = odd_texts()
    for i, text in enumerate(texts):
        text, after = text or "", texts[i - 1] or ""
        third = len(text) // 3
        edited = text[: len(text) - third] + after[:third]
        assert got[i].n_chars == len(text) and got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[i].near_edited <= 1 and 0 <= got[i].near_next <= 1
    same = [got[i] for i, t in enumerate(texts) if t == " ".join(words(1, 120))]
    assert len({r.fingerprint for r in same}) == 1 and same[0].near_edited > 0.4


def test_long_texts_keep_the_anchors_of_a_shared_passage(spark):
    passage = words(7, 60, 10**6)
    long = [[*words(8, 9000, 10**6), *passage, *words(9, 9000, 10**6)], [*words(10, 500, 10**6), *passage, *words(11, 15000, 10**6)]]
    table = spark.createDataFrame([(" ".join(t),) for t in long], "text string")
    one, two = ({a["hash"]: a["position"] for a in r.mark} for r in table.select(syncmers.fingerprint(F.col("text")).alias("mark")).collect())
    both = one.keys() & two.keys()
    assert len(both) >= 15 and {one[h] - two[h] for h in both} == {8500}
    mark = syncmers.fingerprint(F.col("text"))
    assert table.select(syncmers.likeness(mark, syncmers.fingerprint(F.lit(" ".join(passage)))).alias("x")).where("x > 0").count() == 2


@pytest.mark.parametrize("rows, common", [(1, 1000), (400, 1000), (400, 1), (400, 50)])
def test_archives_round_trip(spark, scratch, monkeypatch, rows, common):
    monkeypatch.setattr(archives, "COMMON_PAYLOADS", common)
    monkeypatch.setattr(archives, "ARCHIVE_BYTES", 20_000)
    html = [None, "", "short", "short", *[f"<p>{'same' * 40} {k % 50 * (k % 3 > 0)}</p>" for k in range(rows)]]
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://a.org/é\r\n{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    archives.write_archives(pages, f"{scratch}/warc")
    got = {int(r.page): r for r in archives.read_archives(spark, f"{scratch}/warc").collect()}
    assert len(got) == len(html)
    for i, text in enumerate(html):
        payload = (text or "").encode()
        first = html.index(text) if len(payload) >= 100 else i
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if first == i else ("revisit", str(first)))
        assert got[i].payload == (payload if first == i else None)


def test_archives_of_empty_pages_stay_small(spark, scratch, monkeypatch):
    monkeypatch.setattr(archives, "ARCHIVE_BYTES", 50_000)
    pages = spark.range(1000).selectExpr("id AS page_id", "concat('http://a.org/', id) AS url", "IF(id % 2 = 0, '', NULL) AS html")
    archives.write_archives(pages, f"{scratch}/warc")
    files = spark.read.format("binaryFile").load(f"{scratch}/warc").select("length").collect()
    assert len(files) == 10 and max(r.length for r in files) < 2 * sum(r.length for r in files) / len(files)
    assert archives.read_archives(spark, f"{scratch}/warc").select("page").distinct().count() == 1000


def test_tool_calls_are_linked_ordered_and_validated(spark):
    # An invented conversation: call b needs c's result, which comes later; d and e need each other.
    turns = spark.createDataFrame([(1, 0, "user", "hi"), (1, 9, None, None)], "conv_id long, turn long, role string, text string")
    calls = [(1, 1, "b", "add", '{"x": "$result:c"}'), (1, 3, "c", "add", '{"y":1, "x": 2}'), (1, 4, "d", "add", '{"x":"$result:e"}'), (1, 4, "e", "none", '{"x":"$result:d"}'), (1, 5, None, "add", "{")]
    calls = spark.createDataFrame(calls, "conv_id long, turn long, call_id string, tool string, arguments string")
    results = spark.createDataFrame([(1, "b", "3"), (1, "c", "2"), (1, "c", "4"), (1, "lost", "5")], "conv_id long, call_id string, content string")
    tools = spark.createDataFrame([("add", '{"type":"object","properties":{"x":{"type":["integer","string"]}},"additionalProperties":false}')], "tool string, schema string")
    rows = tool_calls.format_conversations(turns, calls, results, tools).orderBy("turn", "depth", "step").collect()
    order = [(r.call_id, r.step) for r in rows]
    assert order.index(("b", 1)) > order.index(("c", 2)) and len(rows) == 11
    answers = {(r.call_id, json.loads(r.line)["content"]): (r.turn, r.problems) for r in rows if r.step == 2}
    assert answers == {("b", "3"): (3, []), ("c", "2"): (3, []), ("c", "4"): (3, ["surplus result"]), ("lost", "5"): (None, ["no call"])}
    problems = {r.call_id: r.problems for r in rows if r.step == 1}
    assert problems["b"] == [] and problems["c"] == ["$.y: not allowed"] and "circular reference" in problems["d"]
    assert "unknown tool" in problems["e"] and problems[None] == ["$: not JSON", "no result"]
    assert next(r.line for r in rows if r.call_id == "c" and r.step == 1) == '{"arguments":{"x":2,"y":1},"id":"c","role":"assistant","tool":"add"}'


def test_empty_tables(spark, empty, scratch):
    labelled = spark.createDataFrame([], "text string, toxic int, lang string")
    assert ngram_join.near_duplicates(empty).count() == 0
    assert block_names.exact_duplicates(empty).count() == 0
    assert packing.pack_documents(empty).count() == 0
    assert mixing.mix_sources(empty).count() == 0
    assert syncmers.compare_with_edits(empty).count() == 0
    assert toxicity.toxic_passages(empty, toxicity.fit(labelled)).count() == 0
    assert language.identify(empty, language.fit(labelled)).count() == 0
