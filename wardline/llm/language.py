"""Language identification by words first, then by ever shorter character n-grams.

A word seen in the training texts counts with its log frequency in each
language. An unseen word falls back to its longest n-grams that are known,
from five characters down to one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.words import ALPHANUMERIC, Block, byte_class, byte_hashes, find_words, per_text, text_blocks
from wardline.sources.tables import saved

#: Most training texts. They bound the model too: it keeps all their words and n-grams.
TRAINING_ROWS = 8_000
LONGEST = 5
UNKNOWN = "und"
_LETTERS = ALPHANUMERIC & ~byte_class("0123456789", beyond_ascii=False)


class Level(NamedTuple):
    """Known keys in order and, for each, the log frequency in every language."""

    keys: np.ndarray
    logs: np.ndarray


class LanguageModel(NamedTuple):
    """Level 0 holds words, level n the n-grams of n characters."""

    languages: list[str]
    levels: list[Level]


class _Grams(NamedTuple):
    word: np.ndarray
    key: np.ndarray


def _ngrams(block: Block, start: np.ndarray, end: np.ndarray, n: int) -> _Grams:
    """The runs of ``n`` characters within each word, by their hash; ASCII case makes no difference."""
    first = np.append(np.flatnonzero((block.data & 0xC0) != 0x80), len(block.data))  # where characters start
    before = np.searchsorted(first, start)
    count = np.maximum(np.searchsorted(first, end) - before - n + 1, 0)
    word = np.repeat(np.arange(len(start)), count)
    at = np.arange(len(word)) - np.repeat(np.cumsum(count) - count, count) + before[word]
    return _Grams(word, byte_hashes(block, first[at], first[at + n], fold=True))


def _counted(batches: Iterator[pa.RecordBatch], languages: int) -> Iterator[pa.RecordBatch]:
    """How often each word and n-gram stands in the texts of each language, given by number."""
    for batch in batches:
        of_text = batch.column(1).to_numpy()
        done = 0
        for block in text_blocks(batch.column(0)):
            words = find_words(block, _LETTERS, fold=True)
            language = of_text[done : done + block.n][words.text]
            done += block.n
            for level in range(LONGEST + 1):
                grams = _ngrams(block, words.start, words.end, level) if level else _Grams(np.arange(len(words.hash)), words.hash)
                for i in range(languages):
                    keys, n = np.unique(grams.key[language[grams.word] == i], return_counts=True)
                    numbers = [pa.array(np.full(len(keys), x, np.int32)) for x in (i, level)]
                    yield pa.record_batch([*numbers, pa.array(keys.view(np.int64)), pa.array(n.astype(np.int64))], ["language", "level", "key", "n"])


def _level(counts: DataFrame, languages: int) -> Level:
    """One level of the model from ``key, language, n``, fetched as plain numbers."""
    rows = counts.toArrow()
    keys, at = np.unique(rows["key"].to_numpy().view(np.uint64), return_inverse=True)
    logs = np.full((len(keys), languages), 0.1, np.float32)
    logs[at, rows["language"].to_numpy()] += rows["n"].to_numpy()
    if len(keys):
        np.log(logs / logs.sum(axis=0, dtype=float).astype(np.float32), out=logs)
    return Level(keys, logs)


def fit_languages(docs: DataFrame, usable: Column | bool = True, rows: int = TRAINING_ROWS) -> LanguageModel:
    """Count words and n-grams per ``lang`` over up to ``rows`` documents.

    Takes rows with a text, a ``lang`` and an id, those for which ``usable``
    holds, chosen by a hash of the id. Every word and n-gram of theirs is kept.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull() & F.lit(usable))
    chosen = labelled.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    sample = saved(labelled.join(F.broadcast(chosen), "doc_id").select("text", "lang"), "language-sample")  # at most ``rows`` ids
    languages = [r["lang"] for r in sample.select("lang").distinct().orderBy("lang").collect()]
    number = F.array_position(F.array(*map(F.lit, languages)).cast("array<string>"), F.col("lang")) - 1
    counted = sample.select("text", number.cast("int")).mapInArrow(lambda b: _counted(b, len(languages)), "language int, level int, key bigint, n bigint")
    counts = saved(counted.groupBy("language", "level", "key").agg(F.sum("n").alias("n")), "language-counts")
    return LanguageModel(languages, [_level(counts.where(F.col("level") == i).select("key", "language", "n"), len(languages)) for i in range(LONGEST + 1)])


def _known(level: Level, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys the level has, and their places in it."""
    if not len(level.keys):
        return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
    at = np.minimum(np.searchsorted(level.keys, keys), len(level.keys) - 1)
    return level.keys[at] == keys, at


def word_logs(block: Block, start: np.ndarray, end: np.ndarray, hashes: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Log frequency per language of each word, by the first level that knows it; 0 if none does."""
    logs = np.zeros((len(start), len(model.languages)))
    known, at = _known(model.levels[0], hashes)
    logs[known] = model.levels[0].logs[at[known]]
    left = np.flatnonzero(~known)
    for n in range(LONGEST, 0, -1):
        grams = _ngrams(block, start[left], end[left], n)
        known, at = _known(model.levels[n], grams.key)
        word, at = grams.word[known], at[known]
        found = np.bincount(word, minlength=len(left))
        for i in range(len(model.languages)):
            total = np.bincount(word, weights=model.levels[n].logs[at, i], minlength=len(left))
            logs[left, i] = total / np.maximum(found, 1)
        left = left[found == 0]
    return logs


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1 to ``docs``.

    Texts without a letter, null texts among them, are ``und`` with score 0,
    as are all texts if the model knows no language. Equal scores go to the
    first language by name. Columns with these names are replaced.
    """
    fitted = docs.sparkSession.sparkContext.broadcast(model)

    def identify(block: Block) -> dict[str, object]:
        model = fitted.value
        if not model.languages:
            return {"lang_pred": pa.array([UNKNOWN] * block.n), "score": np.zeros(block.n)}
        words = find_words(block, _LETTERS, fold=True)
        _, first, same = np.unique(words.hash, return_index=True, return_inverse=True)
        logs = word_logs(block, words.start[first], words.end[first], words.hash[first], model)
        sums = np.stack([np.bincount(words.text, weights=x[same], minlength=block.n) for x in logs.T], axis=1)
        best = sums.argmax(axis=1)
        score = 1 / np.exp(np.clip(sums - sums.max(axis=1, keepdims=True), -50, 0)).sum(axis=1)
        ascii_letter = np.bincount(words.text, minlength=block.n) > 0
        texts = [bytes(block.data[a:b]).decode() if ok else "" for a, b, ok in zip(block.bounds[:-1], block.bounds[1:], ascii_letter, strict=True)]
        letters = np.array([any(map(str.isalpha, t)) for t in texts], bool)
        names = [model.languages[i] if ok else UNKNOWN for i, ok in zip(best, letters, strict=True)]
        return {"lang_pred": pa.array(names, pa.string()), "score": np.where(letters, score, 0.0)}

    found = docs.withColumn("_found", per_text(identify, "lang_pred: string, score: double")(text))
    return found.withColumns({"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")}).drop("_found")
