"""Corpus operators against plain Python versions of their definitions. All texts are made up for the tests."""

import math
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from duebook.llm import archives, language, mixing, syncmers, tool_calls, toxicity, url_rules


def spark_hash(*values):
    """What Spark's xxhash64 gives for texts and numpy integers; nulls are passed over."""
    seed = 42
    for value in values:
        if value is not None:
            seed = xxhash.xxh64(value.encode() if isinstance(value, str) else value.tobytes(), seed=seed).intdigest()
    return seed - (1 << 64) if seed >> 63 else seed


def plain_anchors(words):
    padded = [""] * 4 + words
    pairs = [spark_hash(*padded[k : k + 2]) for k in range(len(padded))]
    found = []
    for k in range(len(words)):
        inner = pairs[k : k + 4]
        if min(inner) in (inner[0], inner[3]):
            found.append((spark_hash(*map(np.int64, (inner[0], inner[2], inner[3]))), k - 4))
    return found


def test_anchors_equal_a_plain_version(spark):
    draw = np.random.default_rng(4)
    texts = [[f"w{x}" for x in draw.integers(0, 30, n)] for n in (1, 2, 5, 6, 40, 700)]
    table = spark.createDataFrame([(i, " \n".join(t)) for i, t in enumerate(texts)], "id long, text string")
    got = {r.id: [tuple(a) for a in r.mark] for r in table.select("id", syncmers.fingerprint(F.col("text")).alias("mark")).collect()}
    assert got == {i: plain_anchors(t) for i, t in enumerate(texts)}


def poisson_count(rate, chance):
    """The smallest count whose cumulative probability reaches ``chance``."""
    count, term = 0, math.exp(-rate)
    total = term
    while total < chance:
        count += 1
        term *= rate / count
        total += term
    return count


def test_copies_equal_a_plain_version(spark):
    # Repeated rows, documents without id, text or source, and one small source that is repeated often.
    rows = [(k, f"text {k} " * 20, "large") for k in range(300)] + [(k, "tiny", "small") for k in range(300, 310)]
    rows += [(5, rows[5][1], "large"), (None, "nameless", "small"), (None, None, None), (400, "", None)]
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(text or "") + 1
    weights = {s: size**0.7 for s, size in sizes.items()}
    want = Counter()
    for row in rows:
        doc_id, text, source = row
        rate = weights[source] / sum(weights.values()) * sum(sizes.values()) / sizes[source]
        own = np.int64(spark_hash(None if doc_id is None else np.int64(doc_id)))
        nameless = np.int64(spark_hash(text)) if doc_id is None else None
        drawn = spark_hash(own, nameless, np.int32(1), np.int32(7))
        want[row] += poisson_count(rate, (drawn % (1 << 52) + 0.5) / (1 << 52))
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), seed=7)
    assert Counter(tuple(r) for r in mixed.collect()) == +want


def plain_segments(scores, at=0):
    """The best run, then the same for what lies to its left and right."""
    runs = [(sum(scores[a:b]), a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    best, a, b = max(runs, default=(0, 0, 0))
    return [] if best <= 0 else [*plain_segments(scores[:a], at), (at + a, at + b), *plain_segments(scores[b:], at + b)]


@pytest.mark.parametrize("seed", range(5))
def test_segments_equal_a_plain_version(seed):
    scores = np.random.default_rng(seed).normal(-0.2, 1, 45)
    found = toxicity.segments(scores)
    assert [(a, b) for _, a, b in found] == plain_segments(scores.tolist())
    assert np.allclose([s for s, _, _ in found], [scores[a:b].sum() for _, a, b in found])


def test_toxic_rows_are_dropped_whole(spark):
    # An invented insult marks the toxic texts; the column named score belongs to the table.
    texts = [f"{'zork blarg zork ' * (k % 4 == 0)}{' '.join(f'w{x}' for x in np.random.default_rng(k).integers(0, 300, 60))}" for k in range(600)]
    model = toxicity.fit(spark.createDataFrame([(t, int(k % 4 == 0)) for k, t in enumerate(texts)], "text string, toxic int"))
    rows = [(1, texts[0], "a"), (2, texts[1], "b"), (2, texts[1], "b"), (3, None, "c"), (None, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    assert Counter(tuple(r) for r in toxicity.drop_toxic(docs, model).collect()) == Counter(rows[1:])
    scored = toxicity.toxic_passages(docs, model).where("doc_id = 3 OR doc_id IS NULL").collect()
    assert [(r.score, r.passages) for r in scored] == [(0.0, []), (0.0, [])]


def test_ngrams_equal_a_plain_version():
    text = "Das ist, ja: EIN Test 12 ist das."
    plain = "".join(c if c.isalpha() else " " for c in text.lower())
    slots = list(language.ngrams(np.frombuffer(text.encode(), dtype=np.uint8)))
    for n, found in zip(language.NGRAM_BYTES, slots, strict=True):
        grams = [plain[k : k + n] for k in range(len(plain) - n + 1)]
        assert len(found) == len(grams) and len(set(zip(grams, found.tolist()))) == len(set(grams)) == len(set(found.tolist()))


def test_one_wrong_bit_does_not_change_the_language():
    code = language.codewords(12)
    model = language.Model([f"l{k}" for k in range(12)], code, np.zeros((1, code.shape[1])))
    for k, word in enumerate(code):
        for bit in range(len(word)):
            margins = word.astype(float)
            margins[bit] *= -1
            best, first, second = model.decode(margins)
            assert best == k and first > second


def test_archives_of_repeated_and_missing_ids(spark, scratch):
    html = "<p>" + "same " * 40
    pages = spark.createDataFrame([(1, "u", html), (1, "v", html), (None, "w", html), (2, None, html)], "page_id long, url string, html string")
    archives.write_archives(pages, f"{scratch}/warc")
    got = sorted((r.page or "", r.record_type, r.refers_to or "") for r in archives.read_archives(spark, f"{scratch}/warc").collect())
    assert got == [("", "revisit", "1"), ("1", "response", ""), ("1", "response", ""), ("2", "revisit", "1")]


def test_empty_tables_of_pages_and_calls(spark, scratch):
    none = lambda schema: spark.createDataFrame([], schema)
    pages, rules = none("page_id long, url string, html string"), none("host string, path string, verdict string")
    assert url_rules.judge_urls(pages, rules).count() == 0
    archives.write_archives(pages, f"{scratch}/warc")
    assert archives.read_archives(spark, f"{scratch}/warc").count() == 0
    calls = none("conv_id long, turn long, call_id string, tool string, arguments string")
    lines = tool_calls.format_conversations(none("conv_id long, turn long, role string, text string"), calls, none("conv_id long, call_id string, content string"), none("tool string, schema string"))
    assert lines.count() == 0


def test_a_busy_domain_is_judged_in_parts(spark, monkeypatch):
    monkeypatch.setattr(url_rules, "SWEPT_URLS", 5)
    pages = spark.range(200).selectExpr("id AS page_id", "IF(id % 3 = 0, NULL, concat('http://a.org/', id % 2, '/', id)) AS url")
    rules = spark.createDataFrame([("org", "/", "allow"), ("a.org", "/1/", "block")], "host string, path string, verdict string")
    got = {(r.url is None, r.rule, r.verdict): r.n for r in url_rules.judge_urls(pages, rules).groupBy("url", "rule", "verdict").agg(F.count("*").alias("n")).groupBy(F.when(F.col("url").isNotNull(), "x").alias("url"), "rule", "verdict").agg(F.sum("n").alias("n")).collect()}
    assert got == {(True, None, "allow"): 67, (False, "org/", "allow"): 66, (False, "a.org/1/", "block"): 67}
