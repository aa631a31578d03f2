"""Language identification with error-correcting output codes.

Every language has a codeword of bits. For each bit a binary classifier tells, from the
character n-grams of a text, whether the text's language has a 1 or a 0 there. The bits of a
text are then decoded to the language whose codeword loses least, where a bit counts by how
sure its classifier is. Single wrong bits so do not change the result, and a text whose two
best languages lose nearly the same is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.words import LOWER, mix, slices, words_of
from duebook.session import ship_package

# N-grams are counted in so many slots.
SLOTS = 1 << 16
NGRAM_BYTES = (2, 3, 4)
# Labelled texts per language that the classifiers are fitted on, at most in expectation.
ROWS_PER_LANGUAGE = 20_000
NO_WORDS = np.zeros(256, dtype=bool)
# Texts are scored in stretches of so many bytes.
STRETCH = 1 << 20


def codewords(languages: int) -> np.ndarray:
    """One row of +1 and -1 per language, with rows and columns far apart.

    Up to five languages get every way to split them in two; more get the columns of a random
    matrix that is the best of many.
    """
    if languages <= 5:
        splits = np.arange(1, 1 << max(0, languages - 1))
        return np.array([[1 if i < languages - 1 and s >> i & 1 else -1 for s in splits] for i in range(languages)]).reshape(languages, -1)
    draw, best = np.random.default_rng(0), (-1, None)
    for _ in range(200):
        code = draw.choice([-1, 1], size=(languages, 6 * int(np.ceil(np.log2(languages)))))
        code = code[:, np.abs(code.sum(axis=0)) < languages]
        apart = (code[:, None, :] != code[None]).sum(axis=2) + 10**6 * np.eye(languages, dtype=int)
        if apart.min() > best[0]:
            best = (apart.min(), code)
    return best[1]


def ngrams(data: np.ndarray) -> Iterator[np.ndarray]:
    """Slots of all n-grams in a run of bytes: A-Z lower-cased, other ASCII but letters as a blank."""
    plain = LOWER[data]
    plain = np.where((plain < 128) & ((plain < 97) | (plain > 122)), 32, plain).astype(np.uint64)
    value = plain.copy()
    for n in range(2, max(NGRAM_BYTES) + 1):
        value = value[:-1] << np.uint64(8) | plain[n - 1 :]
        if not len(value):
            return
        if n in NGRAM_BYTES:
            yield (mix(value + np.uint64(n << 40)) % np.uint64(SLOTS)).astype(np.int64)


@dataclass
class Model:
    languages: list[str]
    code: np.ndarray  # languages x bits
    weights: np.ndarray  # slots x bits

    def margins(self, data: np.ndarray) -> np.ndarray:
        """For each bit the mean evidence of the text's n-grams for a 1."""
        total, n = np.zeros(self.weights.shape[1]), 0
        for at in range(0, len(data), STRETCH):
            for slots in ngrams(data[at : at + STRETCH]):
                total += self.weights[slots].sum(axis=0)
                n += len(slots)
        return total / max(1, n)

    def decode(self, margins: np.ndarray) -> tuple[int, float, float]:
        """The language that loses least, its share of the belief, and the next one's."""
        loss = np.logaddexp(0, -8 * self.code * margins).sum(axis=1)
        belief = np.exp(loss.min() - loss)
        belief /= belief.sum()
        order = np.argsort(-belief, kind="stable")
        return int(order[0]), float(belief[order[0]]), float(belief[order[1]]) if len(order) > 1 else 0.0


def fit(labelled: DataFrame, text_col: str = "text", language_col: str = "lang") -> Model:
    """Fit the bit classifiers on texts of known language; rows without one are left out.

    Of each language at most ``ROWS_PER_LANGUAGE`` texts, in expectation, are used, chosen by a
    hash of the text.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.select(F.col(text_col).alias("text"), F.col(language_col).alias("lang")).where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().orderBy("lang").collect()}
    languages = sorted(sizes)
    if not languages:
        return Model([], np.zeros((0, 0)), np.zeros((SLOTS, 0)))
    number = {lang: k for k, lang in enumerate(languages)}
    chance = F.create_map(*[F.lit(x) for lang in languages for x in (lang, int(min(1.0, ROWS_PER_LANGUAGE / sizes[lang]) * (1 << 40)))])
    rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 40)) < chance[F.col("lang")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            data = words_of(batch.column(0), NO_WORDS)
            for lang, a, b in zip(batch.column(1).to_pylist(), data.offsets[:-1], data.offsets[1:]):
                own = counts.setdefault(lang, np.zeros(SLOTS, dtype=np.int64))
                for at in range(a, b, STRETCH):
                    for slots in ngrams(data.data[at : min(b, at + STRETCH)]):
                        np.add.at(own, slots, 1)
        for lang, own in counts.items():
            used = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(used), number[lang])), pa.array(used), pa.array(own[used])], ["lang", "slot", "n"])

    seen = rows.mapInArrow(count, "lang long, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((len(languages), SLOTS))
    counts[seen["lang"], seen["slot"]] = seen["n"]
    chances = (counts + 0.1) / (counts + 0.1).sum(axis=1, keepdims=True)
    code = codewords(len(languages))
    # A bit's classifier compares the mean frequencies of the languages on either side.
    weights = np.stack([np.log(chances[bit > 0].mean(axis=0)) - np.log(chances[bit < 0].mean(axis=0)) for bit in code.T], axis=1) if code.size else np.zeros((SLOTS, 0))
    return Model(languages, code, weights.astype(np.float32))


def identify(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text", gap: float = 0.2) -> DataFrame:
    """Name the language of each text.

    Returns one row per document: the id, ``lang_pred``, ``score`` (0 to 1, the decoded
    language's share of the belief) and ``ambiguous`` (the next language's share is within
    ``gap``). A text that is null or has no letter, or any text if the model knows no language,
    is ``und`` with score 0. Repeated rows are judged each for itself; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in slices(batches):
            data, out = words_of(batch.column(1), NO_WORDS), []
            lettered = batch.column(2).to_pylist()
            for letters, a, b in zip(lettered, data.offsets[:-1], data.offsets[1:]):
                if letters and model.languages:
                    best, score, second = model.decode(model.margins(data.data[a:b]))
                    out.append((model.languages[best], score, score - second <= gap))
                else:
                    out.append(("und", 0.0, False))
            columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], [id_col, "lang_pred", "score", "ambiguous"])

    kind = docs.schema[id_col].dataType.simpleString()
    letters = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    return docs.select(id_col, text_col, letters.alias("letters")).mapInArrow(judge, f"`{id_col}` {kind}, lang_pred string, score double, ambiguous boolean")
