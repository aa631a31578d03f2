"""Toxic passages: maximum-scoring segments of token log-odds, calibrated by extreme-value theory.

* *Log-odds.* Labelled texts are counted per token and label. A token's score is the log of how
  much likelier it is in toxic texts, with Dirichlet priors proportional to its frequency in
  all of them, less a margin for its uncertainty; rare tokens so stay near zero. A word is
  scored by itself and by its first letters, which also covers inflected and unseen words.
* *Segments.* With a small cost per word, toxic passages are the runs of words whose sum no
  neighbouring words could raise. One linear scan finds all of them in a text.
* *Calibration.* The largest segment score of a clean text follows an extreme-value (Gumbel)
  distribution that grows with the log of its length. Its two parameters are fitted on clean
  texts. A text's score combines the chances that each of its segments is a coincidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.words import PUNCTUATION, Words, mix, slices, words_of
from duebook.session import bounded_broadcast, ship_package, store

# Token counts are kept in so many slots, so that the model has one size on any corpus.
SLOTS = 1 << 20
# Labelled texts that the model is fitted on, at most.
LABELLED_ROWS = 1_000_000
# Words are scored by themselves and by so many first bytes.
STEM_BYTES = 4
WORD_COST = 1.0
# A passage counts if a clean text has one like it with at most this chance.
SIGNIFICANCE = 3e-4


def _slots(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The slots of each word and of its first letters."""
    full, stem = words.hashes(), words.hashes(STEM_BYTES)
    return tuple((mix(h + np.uint64(k)) % np.uint64(SLOTS)).astype(np.int64) for k, h in enumerate((full, stem)))


@dataclass
class Model:
    """Scores per slot, and the extreme-value parameters of clean texts."""

    scores: np.ndarray
    decay: float = 1.0
    factor: float = 1.0

    def word_scores(self, words: Words) -> np.ndarray:
        full, stem = _slots(words)
        one, two = self.scores[full], self.scores[stem]
        return np.where(np.abs(one) >= np.abs(two), one, two) - WORD_COST


def log_odds(counts: DataFrame, prior: float = 10_000.0, margin: float = 1.0) -> DataFrame:
    """Add ``score`` to texts per slot (toxic, clean): log-odds less ``margin`` standard errors."""
    toxic, clean = (x or 0 for x in counts.agg(F.sum("toxic"), F.sum("clean")).first())
    expected = prior * (F.col("toxic") + F.col("clean") + 0.5) / (toxic + clean + 0.5 * SLOTS)
    a, b = F.col("toxic") + expected, F.col("clean") + expected
    odds = F.log(a / (toxic + prior - a)) - F.log(b / (clean + prior - b))
    sure = F.signum(odds) * F.greatest(F.lit(0.0), F.abs(odds) - margin * F.sqrt(1 / a + 1 / b))
    return counts.withColumn("score", sure if toxic and clean else F.lit(0.0))


def segments(scores: np.ndarray) -> list[tuple[float, int, int]]:
    """All maximal-scoring runs of a sequence as (score, start, stop), in linear time.

    Only positions with a positive score can begin or end a run, so the scan steps over those
    and takes what lies between from running sums.
    """
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[list] = []  # [sum before, sum after, start, stop, nearest earlier run with a smaller sum before]
    for at in np.flatnonzero(scores > 0).tolist():
        run = [sums[at], sums[at + 1], at, at + 1, -1]
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][0] >= run[0]:
                j = found[j][4]
            run[4] = j
            if j < 0 or found[j][1] >= run[1]:
                found.append(run)
                break
            run[0], run[2] = found[j][0], found[j][2]
            del found[j:]
    return [(float(b - a), start, stop) for a, b, start, stop, _ in found]


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts per slot and label over a task; a text counts once however often it repeats a token."""
    counts = np.zeros((2, SLOTS), dtype=np.int64)
    for batch in slices(batches, 2000):
        words = words_of(batch.column(0), PUNCTUATION)
        text = np.repeat(np.arange(batch.num_rows) * SLOTS, np.diff(words.first))
        label = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
        for slots in _slots(words):
            once = np.unique(text + slots)
            toxic = label[once // SLOTS]
            counts[1] += np.bincount(once[toxic] % SLOTS, minlength=SLOTS)
            counts[0] += np.bincount(once[~toxic] % SLOTS, minlength=SLOTS)
    used = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[1][used]), pa.array(counts[0][used])], ["slot", "toxic", "clean"])


def _decay(scores: np.ndarray, weights: np.ndarray) -> float:
    """The positive x at which the mean of exp(x * score) over clean words is 1."""
    low, high = 0.01, 20.0
    mean = lambda x: float((weights * np.exp(np.minimum(x * scores, 500))).sum() / weights.sum())
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if mean(middle) < 1 else (low, middle)
    return low


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic") -> Model:
    """Fit a model on texts labelled 1 (toxic) or 0; rows with another label are left out.

    At most ``LABELLED_ROWS`` rows, in expectation, are used, chosen by a hash of their text.
    Without toxic or clean examples every text gets the same score.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label")).where("label IN (0, 1)")
    share = min(1.0, LABELLED_ROWS / max(1, rows.count()))
    if share < 1:
        rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 40)) < int(share * (1 << 40)))
    counts = rows.mapInArrow(_count_tokens, "slot long, toxic long, clean long").groupBy("slot").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    scored = store(log_odds(store(counts, "token-counts")), "token-scores")
    # Most slots score 0, so few rows come to the driver.
    telling = scored.where("score != 0").select(F.col("slot").cast("int"), F.col("score").cast("float")).toPandas()
    model = Model(np.zeros(SLOTS, dtype=np.float32))
    model.scores[telling["slot"]] = telling["score"]
    usual = scored.groupBy(F.round("score", 2).alias("score")).agg(F.sum("clean").alias("texts")).toPandas()
    if len(usual):
        model.decay = _decay(usual["score"].to_numpy(dtype=float) - WORD_COST, usual["texts"].to_numpy(dtype=float) + 1e-9)

    shared = labelled.sparkSession.sparkContext.broadcast(model)

    def extremes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Clean texts and the sum of words * exp(-decay * largest score), whose ratio is the factor."""
        texts, total = 0, 0.0
        for batch in slices(batches):
            words = words_of(batch.column(0), PUNCTUATION)
            scores = shared.value.word_scores(words)
            for a, b in zip(words.first[:-1], words.first[1:]):
                if b > a:
                    best = max((s for s, _, _ in segments(scores[a:b])), default=0.0)
                    texts, total = texts + 1, total + (b - a) * float(np.exp(-shared.value.decay * best))
        yield pa.RecordBatch.from_arrays([pa.array([texts]), pa.array([total])], ["texts", "total"])

    texts, total = rows.where("label = 0").mapInArrow(extremes, "texts long, total double").agg(F.sum("texts"), F.sum("total")).first()
    model.factor = texts / total if texts and total else 1.0
    return model


def score_texts(texts: pa.Array, model: Model, significance: float) -> tuple[list[float], list[list[dict]]]:
    """The score of each text, and its passages that clean texts have with at most that chance."""
    words, bar = words_of(texts, PUNCTUATION), -np.log(significance)
    values, results, found = model.word_scores(words), [], []
    for begin, a, b in zip(words.offsets, words.first[:-1], words.first[1:]):
        own, evidence = [], [0.0]
        for s, start, stop in segments(values[a:b]):
            # The chance that a clean text of this length has such a segment anywhere.
            chance = max(1e-300, -np.expm1(-model.factor * (b - a) * np.exp(-model.decay * s)))
            evidence.append(-np.log(chance))
            if chance <= significance:
                place = words.starts[a + start]
                own.append({"start": int(place - begin), "length": int(words.ends[a + stop - 1] - place), "score": s, "chance": float(chance)})
        total = max(max(evidence), sum(e for e in evidence if e >= bar))
        results.append(float(total / (total + bar)))
        found.append(own)
    return results, found


def toxic_passages(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text", significance: float = SIGNIFICANCE) -> DataFrame:
    """Score each text and list its significant toxic passages.

    Returns one row per document: the id, ``score`` (0 to 1; 0.5 where a coincidence has the
    chance ``significance``) and ``passages``, an array of (``start``, ``length`` in bytes of the
    UTF-8 text, ``score``, ``chance``), in order. Null, empty and wordless texts score 0.
    Repeated rows are scored each for itself; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    passage = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("score", pa.float64()), ("chance", pa.float64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            results, found = score_texts(batch.column(1), shared.value, significance)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(results, pa.float64()), pa.array(found, pa.list_(passage))], [id_col, "score", "passages"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(score, f"`{id_col}` {kind}, score double, passages array<struct<start: long, length: long, score: double, chance: double>>")


def drop_toxic(docs: DataFrame, model: Model, text_col: str = "text", significance: float = SIGNIFICANCE) -> DataFrame:
    """The rows of ``docs``, with all of their columns, whose text scores less than 0.5.

    Null, empty and wordless texts score 0 and stay. Repeated rows are judged alike, and texts
    of any length are scored whole.
    """
    ship_package(docs.sparkSession)
    shared, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            results, _ = score_texts(batch.column(at), shared.value, significance)
            yield batch.filter(pa.array([r < 0.5 for r in results], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def labelled_texts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Texts with a label; labels are broadcast if they are few, else both sides are shuffled."""
    return docs.join(bounded_broadcast(labels), id_col)
