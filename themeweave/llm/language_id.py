"""Language identification with averaged subword embeddings.

A text is the average of the embeddings of its hashed byte n-grams; a linear softmax over
that average names the language. The model is trained by stochastic gradient descent on a
bounded sample of labelled documents. Part of the sample is kept back to calibrate the
confidence (temperature scaling) and to choose the rejection threshold: the confidence
below which only ``REJECT_SHARE`` of correctly named texts fall.

For prediction the embeddings and the softmax weights are multiplied out into one score
per n-gram and language, so a whole text costs one table lookup per n-gram.

Defined results: a null text or one without a letter is ``und`` with score 0 and is
rejected. Rows with a null label are never learned from. Ties go to the language that
sorts first. Without any labelled rows every text is ``und``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most documents that are learned from, for each language. The more languages there are and
#: the longer their texts, the fewer each one gets, so that all of them together stay near
#: ``SAMPLE_BYTES``, which is what the task that trains the model holds.
SAMPLE_PER_LANGUAGE = 500
SAMPLE_BYTES = 160 << 20
BUCKETS = 1 << 15
SIZES = (2, 3, 4)
DIMENSIONS = 16
EPOCHS = 8
REJECT_SHARE = 0.001
#: No text is rejected whose confidence is above this.
MAX_THRESHOLD = 0.5
UNDETERMINED = "und"
#: Bytes looked at together; bounds the memory that a long text takes.
BLOCK = 1 << 19

_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint32)
_FACTORS = (0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F)


def _text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each text starts and ends."""
    texts = pa.concat_arrays([texts.fill_null("").cast(pa.large_binary())])
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = texts.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8), offsets


def _subwords(data: np.ndarray, offsets: np.ndarray):
    """``(text numbers, first positions, buckets)`` of n-grams, block by block: the buckets
    of text ``numbers[i]`` begin at ``firsts[i]``."""
    longest = max(SIZES)
    for start in range(int(offsets[0]), int(offsets[-1]), BLOCK):
        stop = min(start + BLOCK, int(offsets[-1]))
        codes = _LOWER[data[start : min(stop + longest - 1, int(offsets[-1]))]]
        low, high = np.searchsorted(offsets, [start, stop - 1], side="right") - 1
        edges = np.clip(offsets[low : high + 2], start, None)
        for size in SIZES:
            hashed = np.full(max(0, len(codes) - size + 1), size, np.uint32)
            for i in range(size):
                hashed = (hashed ^ codes[i : i + len(hashed)]) * np.uint32(_FACTORS[i])
                hashed ^= hashed >> np.uint32(15)
            lows = np.minimum(edges[:-1], stop)
            highs = np.minimum(np.minimum(edges[1:], stop), offsets[low + 1 : high + 2] - size + 1)
            counts = np.maximum(highs - lows, 0)
            keep = np.flatnonzero(counts)
            if not len(keep):
                continue
            firsts = np.concatenate([[0], np.cumsum(counts[keep])[:-1]])
            at = np.arange(counts.sum()) + np.repeat(lows[keep] - start - firsts, counts[keep])
            yield low + keep, firsts, hashed[at] & np.uint32(BUCKETS - 1)


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # (languages, buckets): softmax input that one n-gram adds
    bias: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """One row per text, one column per language."""
        totals = np.zeros((len(self.languages), len(offsets) - 1))
        counts = np.zeros(len(offsets) - 1)
        for numbers, firsts, buckets in _subwords(data, offsets):
            np.add.at(counts, numbers, np.diff(np.append(firsts, len(buckets))))
            for language, table in enumerate(self.scores):
                totals[language, numbers] += np.add.reduceat(table[buckets], firsts, dtype=np.float64)
        return _softmax((totals / np.maximum(counts, 1)).T + self.bias, self.temperature)


def _softmax(values: np.ndarray, temperature: float) -> np.ndarray:
    scaled = values / temperature
    scaled = np.exp(scaled - scaled.max(axis=1, keepdims=True))
    return scaled / scaled.sum(axis=1, keepdims=True)


def _bucket_shares(texts: pa.Array) -> pa.Array:
    """For each text its distinct buckets and the share of its n-grams in each, packed."""
    data, offsets = _text_bytes(texts)
    rows = []
    for i in range(len(texts)):
        counts = np.zeros(BUCKETS, np.int64)
        for _, _, buckets in _subwords(data, offsets[i : i + 2]):
            counts += np.bincount(buckets, minlength=BUCKETS)
        used = np.flatnonzero(counts)
        shares = (counts[used] / max(1, counts.sum())).astype("<f4")
        rows.append({"buckets": used.astype("<u2").tobytes(), "shares": shares.tobytes()})
    return pa.array(rows, pa.struct([("buckets", pa.binary()), ("shares", pa.binary())]))


def labelled_sample(labelled: DataFrame) -> DataFrame:
    """``doc_id, lang, buckets, shares``: hashed texts of every language, chosen by a hash of
    the id, so the same rows come out of every run."""
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    # A text has at most this many different n-grams; each takes six bytes.
    widest = F.least(F.lit(BUCKETS), F.octet_length("text") * len(SIZES))
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("texts"), F.avg(widest * 6).alias("each")).collect()
    if not sizes:
        return labelled.select("doc_id", "lang", F.lit(b"").alias("buckets"), F.lit(b"").alias("shares"))
    span = 1 << 30
    limits = []
    for row in sizes:
        most = max(1, min(SAMPLE_PER_LANGUAGE, int(SAMPLE_BYTES / len(sizes) / max(1.0, row["each"]))))
        limits += [F.lit(row["lang"]), F.lit(min(span, -(-span * most // row["texts"])))]
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(span)) < F.create_map(*limits)[F.col("lang")]
    shares = F.arrow_udf(lambda texts: _bucket_shares(texts), "buckets binary, shares binary")
    return labelled.where(chosen).select("doc_id", "lang", shares("text").alias("ngrams")).select("doc_id", "lang", "ngrams.*")


_MODEL = pa.schema(
    [("languages", pa.list_(pa.string())), ("scores", pa.binary()), ("bias", pa.binary()), ("temperature", pa.float64()), ("threshold", pa.float64())]
)


def train(labelled: DataFrame, seed: int = 7) -> LanguageModel:
    """Fit a model to the ``text`` and ``lang`` of a bounded sample of ``labelled``.

    The sample meets in one task; the driver receives the finished model.
    """

    def fit_sample(batches):
        rows = [row for batch in batches for row in batch.to_pylist() if row["buckets"]]
        if rows:
            model = _fit(sorted(rows, key=lambda row: (row["doc_id"] is None, row["doc_id"])), seed)
            fitted = [model.languages, model.scores.astype("<f4").tobytes(), model.bias.astype("<f8").tobytes(), model.temperature, model.threshold]
            yield pa.RecordBatch.from_pylist([dict(zip(_MODEL.names, fitted))], _MODEL)

    fitted = labelled_sample(labelled).repartition(1).mapInArrow(
        fit_sample, "languages array<string>, scores binary, bias binary, temperature double, threshold double"
    )
    row = next(iter(fitted.collect()), None)
    if row is None:
        return LanguageModel([UNDETERMINED], np.zeros((1, BUCKETS), np.float32), np.zeros(1))
    scores = np.frombuffer(row["scores"], "<f4").reshape(-1, BUCKETS)
    return LanguageModel(row["languages"], scores, np.frombuffer(row["bias"]), row["temperature"], row["threshold"])


def _fit(rows: list[dict], seed: int) -> LanguageModel:
    languages = sorted({r["lang"] for r in rows})
    random = np.random.default_rng(seed)
    order = random.permutation(len(rows))
    held, used = order[: len(rows) // 5], order[len(rows) // 5 :]
    target = np.array([languages.index(r["lang"]) for r in rows])

    def dense(numbers):
        x = np.zeros((len(numbers), BUCKETS), np.float32)
        for i, n in enumerate(numbers):
            x[i, np.frombuffer(rows[n]["buckets"], "<u2")] = np.frombuffer(rows[n]["shares"], "<f4")
        return x

    embeddings = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = random.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    for epoch in range(EPOCHS):
        # Shares are small numbers, so the embeddings need a far larger step.
        rate = 1.0 - epoch / EPOCHS
        mixed = random.permutation(used)
        for at in range(0, len(mixed), 32):
            batch = mixed[at : at + 32]
            x = dense(batch)
            hidden = x @ embeddings
            wrong = _softmax(hidden @ weights + bias, 1.0)
            wrong[np.arange(len(batch)), target[batch]] -= 1
            wrong = (wrong / len(batch)).astype(np.float32)
            back = wrong @ weights.T
            weights -= rate * hidden.T @ wrong
            bias -= 0.1 * rate * wrong.sum(axis=0)
            embeddings -= 200 * rate * x.T @ back
    model = LanguageModel(languages, (embeddings @ weights).T.copy(), bias)
    if len(held):
        values = np.concatenate([dense(held[i : i + 64]) @ model.scores.T for i in range(0, len(held), 64)]) + bias
        _calibrate(model, values, target[held])
    return model


def _calibrate(model: LanguageModel, values: np.ndarray, target: np.ndarray) -> None:
    def loss(temperature):
        right = _softmax(values, temperature)[np.arange(len(target)), target]
        return -np.log(np.maximum(right, 1e-12)).mean()

    model.temperature = float(min(np.geomspace(0.1, 10, 60), key=loss))
    chances = _softmax(values, model.temperature)
    right = chances.max(axis=1)[chances.argmax(axis=1) == target]
    if len(right):
        model.threshold = float(min(MAX_THRESHOLD, np.quantile(right, REJECT_SHARE)))


def language_of(text: Column, model: LanguageModel) -> Column:
    """``struct<lang_pred, score, accepted>`` of a text column."""

    def predict(texts: pa.Array) -> pa.Array:
        chances = model.probabilities(*_text_bytes(texts))
        best = chances.argmax(axis=1)
        score = chances[np.arange(len(best)), best]
        return pa.StructArray.from_arrays(
            [pa.array(model.languages).take(pa.array(best)), pa.array(score), pa.array(score >= model.threshold)],
            ["lang_pred", "score", "accepted"],
        )

    found = F.arrow_udf(predict, "lang_pred string, score double, accepted boolean")(text)
    readable = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    nothing = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    return F.when(readable, found).otherwise(nothing)


def in_held_out_fold() -> Column:
    """A fifth of the documents, by id, that is never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def identify_languages(documents: DataFrame) -> DataFrame:
    """Train on the documents outside the held-out fold and name the language of all."""
    model = train(documents.where(~in_held_out_fold()))
    named = documents.select(
        "doc_id", in_held_out_fold().alias("held_out"), language_of(F.col("text"), model).alias("language")
    )
    return named.select("doc_id", "held_out", "language.lang_pred", "language.score", "language.accepted")
