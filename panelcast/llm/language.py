"""Language identification by one character language model per language.

Each model is an interpolated Kneser-Ney model over the characters of words, kept as
sorted arrays of n-gram hashes.  A text gets the language whose model has the lowest
cross-entropy per character.  The models are calibrated on texts they weren't fitted to:
a text whose cross-entropy lies far above what its best language shows is rejected.

The models are fitted on a sample of labelled texts, ``per_language`` of each language
on average; every text is read whole when it is scored.

Defined results: a null text, or one without a letter, is ``und`` with score 0 and is
rejected; a null language is never learned; without any learned language all texts are
``und``; repeated rows are scored alike; an empty table gives no rows.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.words import Remembered, mix, slices, utf8, word_spans, word_strings

ORDER = 4
UNKNOWN = "und"
PER_LANGUAGE = 1500
MODEL = ("lang string, hashes array<array<long>>, own array<array<double>>, rest array<array<double>>, "
         "floor double, usual double, spread double, noise double")
_R = np.uint64(0xD6E8FEB86659FD93)
_letters = np.full(0x110000, -1, np.int8)


def characters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters of all words in a row, 0 for anything else, and each one's word number.

    A 0 stands before the first word and after each.
    """
    codes = np.frombuffer(("\n" + "\n".join(words) + "\n").lower().encode("utf-32-le", "replace"), np.uint32)
    for c in np.unique(codes[_letters[codes] < 0]):
        _letters[c] = chr(c).isalpha()
    number = np.cumsum(codes == 10) - 1
    number[codes == 10] -= 1  # a word's end belongs to the word
    return np.where(_letters[codes] == 1, codes, 0).astype(np.uint64), number


def grams(c: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Which positions are predicted, and per order the n-gram hashes and where they are valid.

    An n-gram never reaches back beyond the 0 before its word.
    """
    at = np.arange(len(c))
    last = np.maximum.accumulate(np.where(c == 0, at, 0))
    before = np.concatenate([[0], at[:-1] - last[:-1]])
    predicted = (c > 0) | (before > 0)
    predicted[0] = False
    hashes = [mix(c + np.uint64(1))]
    for _ in range(1, ORDER):
        previous = np.concatenate([hashes[-1][:1], hashes[-1][:-1]])
        hashes.append(mix(previous * _R + c))
    return predicted, hashes, [predicted & (before + 1 >= n) for n in range(ORDER)]


class CharacterModel:
    """Kneser-Ney estimates of one language, by n-gram order.

    ``own`` is an n-gram's discounted share, ``rest`` the weight that the n-gram, as a
    context, leaves to the next lower order.
    """

    def __init__(self, hashes, own, rest, floor: float) -> None:
        self.hashes = [np.asarray(h, np.int64).view(np.uint64) for h in hashes]
        self.own, self.rest = [np.asarray(x) for x in own], [np.asarray(x) for x in rest]
        self.floor = floor

    @classmethod
    def fit(cls, counts: Counter) -> "CharacterModel":
        c, number = characters(list(counts))
        weight = np.fromiter(counts.values(), float, len(counts))[np.clip(number, 0, None)]
        _, hashes, valid = grams(c)
        found, firsts, totals = [], [], []
        for h, ok in zip(hashes, valid):
            at = np.flatnonzero(ok)
            keys, first, where = np.unique(h[at], return_index=True, return_inverse=True)
            found.append(keys)
            firsts.append(at[first])
            totals.append(np.bincount(where, weight[at], len(keys)))
        for n in range(ORDER - 1):  # lower orders count the characters that go before
            longer = np.searchsorted(found[n], hashes[n][firsts[n + 1]])
            spread = np.bincount(longer, minlength=len(found[n]))
            opens = c[firsts[n] - n] == 0 if n else np.zeros(len(found[n]), bool)
            totals[n] = np.where(opens | (spread == 0), totals[n], spread)
        own, rest = [], [np.ones(len(k)) for k in found]
        floor = 0.0
        for n, total in enumerate(totals):
            once, twice = (total == 1).sum(), (total == 2).sum()
            discount = min(0.95, max(0.1, once / max(once + 2 * twice, 1)))
            if n == 0:
                own.append(np.maximum(total - discount, 0) / total.sum())
                floor = (1 - own[0].sum()) / (len(total) + 1)
                continue
            context = np.searchsorted(found[n - 1], hashes[n - 1][firsts[n] - 1])
            context = np.minimum(context, len(found[n - 1]) - 1)
            sums = np.bincount(context, total, len(found[n - 1]))
            own.append(np.maximum(total - discount, 0) / sums[context])
            left = 1 - np.bincount(context, own[n], len(found[n - 1]))
            rest[n - 1] = np.where(sums > 0, left, 1.0)
        return cls([k.view(np.int64) for k in found], own, rest, floor)

    def surprise(self, c, number, words: int, predicted, hashes, valid) -> np.ndarray:
        """Bits that each word takes."""
        p = np.full(len(c), self.floor)
        context = np.full(len(c), -1)
        for n, (keys, h, ok) in enumerate(zip(self.hashes, hashes, valid)):
            at = np.minimum(np.searchsorted(keys, h), len(keys) - 1)
            known = keys[at] == h
            left = np.where(context >= 0, self.rest[n - 1][context], 1.0) if n else 1.0
            p = np.where(ok, np.where(known, self.own[n][at], 0) + left * p, p)
            at = np.where(known if n == 0 else known & ok, at, -1)
            context = np.concatenate([[-1], at[:-1]])
        return np.bincount(number[predicted], -np.log2(np.maximum(p[predicted], 1e-12)), words)


def score_words(models: list[CharacterModel], words: list[str]) -> np.ndarray:
    """Per word: bits under each model, characters predicted, letters."""
    c, number = characters(words)
    predicted, hashes, valid = grams(c)
    out = [m.surprise(c, number, len(words), predicted, hashes, valid) for m in models]
    out += [np.bincount(number[at], minlength=len(words)) for at in (predicted, np.flatnonzero(c))]
    return np.stack(out, axis=1)


def _fit_language(part: pd.DataFrame) -> pd.DataFrame:
    """Fit one language on nine tenths of its sample and calibrate it on the others."""
    texts = part.sort_values("order")["text"].tolist()
    held = texts[::10] if len(texts) >= 50 else texts
    counts = Counter(w for i, t in enumerate(texts) if i % 10 or len(texts) < 50 for w in t.split())
    if not any(ch.isalpha() for w in counts for ch in w):
        return pd.DataFrame(columns=["lang"])
    model = CharacterModel.fit(counts)
    rows = [score_words([model], t.split()).sum(axis=0) for t in held if t.split()]
    rows = np.array([r for r in rows if r[1] > 0]).reshape(-1, 3)
    size, rate = rows[:, 1], rows[:, 0] / np.maximum(rows[:, 1], 1)
    usual = float(np.median(rate)) if len(rate) else 4.0
    long = size >= np.median(size) if len(size) else np.zeros(0, bool)
    spread = float(np.std(rate[long])) if long.any() else 1.0
    noise = float(np.sqrt(np.mean((rate - usual) ** 2 * size))) if len(rate) else 1.0
    return pd.DataFrame([{"lang": part["lang"].iloc[0], "hashes": [h.view(np.int64) for h in model.hashes], "own": model.own,
                          "rest": model.rest, "floor": model.floor, "usual": usual, "spread": spread, "noise": noise}])


def fit_languages(docs: DataFrame, per_language: int = PER_LANGUAGE, most: int = 1000) -> list:
    """One model row per language of ``docs`` (doc_id, text, lang), the ``most`` frequent ones at most."""
    docs = docs.where("lang is not null and text is not null")
    sizes = docs.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(most).collect()
    if not sizes:
        return []
    share = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], min(1.0, per_language / r["count"]))])
    order = F.xxhash64("doc_id", F.lit(7))
    sample = (docs.withColumn("order", order)
              .where((F.pmod("order", F.lit(1 << 20)) / float(1 << 20)) < F.element_at(share, F.col("lang")))
              .select("lang", "text", "order"))
    return sample.groupBy("lang").applyInPandas(_fit_language, MODEL).orderBy("lang").collect()


def _judge(models: list, strict: float):
    """A function from a batch with a text column to its languages, scores, bits and rejections.

    ``strict`` is how many calibrated standard deviations above its language's usual
    cross-entropy a text may lie.
    """
    fitted = [(r["hashes"], r["own"], r["rest"], r["floor"]) for r in models]
    names = np.array([r["lang"] for r in models], object)
    usual, spread, noise = (np.array([r[k] for r in models], float) for k in ("usual", "spread", "noise"))
    key = uuid.uuid4().hex

    def judge(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        if not len(names):
            n = batch.num_rows
            return np.full(n, UNKNOWN, object), np.zeros(n), np.zeros(n), np.ones(n, bool)
        own, known = _worker_models(key, fitted)
        data, offsets = utf8(batch.column("text"))
        hashes, starts, ends = word_spans(data, offsets)
        keys, first, where = np.unique(hashes, return_index=True, return_inverse=True)
        rows = known.get(keys, lambda new: score_words(own, word_strings(data, starts[first[new]], ends[first[new]])))
        total = np.zeros((len(hashes) + 1, len(own) + 2))
        np.cumsum(rows[where], axis=0, out=total[1:])
        sums = np.diff(total[np.searchsorted(starts, offsets)], axis=0)
        size, read = np.maximum(sums[:, -2], 1), sums[:, -1] > 0
        rate = sums[:, :-2] / size[:, None]
        best = np.argmin(rate, axis=1)
        least = rate[np.arange(len(rate)), best]
        share = 1 / np.exp2((least[:, None] - rate) * np.minimum(size, 50)[:, None]).sum(axis=1)
        far = least > usual[best] + strict * np.sqrt(spread[best] ** 2 + noise[best] ** 2 / size)
        return np.where(read, names[best], UNKNOWN), np.where(read, share, 0.0), np.where(read, least, 0.0), ~read | far

    return judge


def identify(docs: DataFrame, models: list, strict: float = 8.0) -> DataFrame:
    """``doc_id, lang_pred, score, bits, rejected`` for each row of ``docs`` (doc_id, text).

    ``score`` is the share of the best language among all, from the differences in
    cross-entropy over at most 50 characters; ``bits`` is the cross-entropy itself.
    """
    judge = _judge(models, strict)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            lang, score, bits, rejected = judge(batch)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lang, pa.string()), pa.array(score), pa.array(bits), pa.array(rejected)],
                                             names=["doc_id", "lang_pred", "score", "bits", "rejected"])

    return (docs.selectExpr("cast(doc_id as long) doc_id", "coalesce(text, '') text")
            .mapInArrow(predict, "doc_id long, lang_pred string, score double, bits double, rejected boolean"))


def recognised(docs: DataFrame, models: list, strict: float = 8.0) -> DataFrame:
    """``docs``, all columns, without the texts that no language's model recognises."""
    judge = _judge(models, strict)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            yield batch.filter(pa.array(~judge(batch)[3]))

    return docs.mapInArrow(keep, docs.schema)


_loaded: dict[str, tuple[list[CharacterModel], Remembered]] = {}


def _worker_models(key: str, fitted: list) -> tuple[list[CharacterModel], Remembered]:
    """This worker's copy of the models and the words it has scored with them."""
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = ([CharacterModel(*m) for m in fitted], Remembered(len(fitted) + 2))
    return _loaded[key]


def is_held_out(remainder: int, parts: int) -> Column:
    """Whether a document's checksum puts it in the part kept for testing."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == remainder, F.lit(False))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    models = fit_languages(docs.where(~is_held_out(1, 3)))
    return identify(docs, models).withColumn("held_out", is_held_out(1, 3))
