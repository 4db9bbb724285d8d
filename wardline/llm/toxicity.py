"""Toxicity of documents by gradient-boosted trees over a dozen dense features.

The features are the densities of insulting words, how close these stand to
words that address the reader, and the rates of capitals, punctuation and
obfuscated words. Besides a short list of insults, the lexicon has the words
and word beginnings that mark toxic documents in a third of the labelled
rows. Trees are grown on the second third, and isotonic regression on the
last one turns their output into probabilities.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.labelled import SAMPLE_ROWS, bucket_of_id, labelled_sample
from wardline.llm.words import ALPHANUMERIC, Block, byte_class, byte_hashes, counts, find_words, per_text, text_blocks

#: Insults that count wherever they occur, in English, German, French and Spanish.
INSULTS = """asshole bastard bitch clown coward creep degenerate disgusting dumb dumbass failure filth fool garbage
hateful idiot idiotic ignorant imbecile jerk liar loser maggot moron moronic pathetic pig rat scum shameful slob stupid
trash ugly useless vermin vile worthless abschaum arschloch depp dummkopf trottel versager widerlich abruti connard
crétin débile imbécile salaud sale basura cabrón estúpido idiota imbécil inútil pendejo""".split()
ADDRESSING = """you your yours yourself ya u ur du dich dir dein deine ihr euch tu toi ton ta tes vous votre te ti tú usted ustedes
vosotros""".split()
#: Words between an insult and an addressing word that still count as close.
NEAR = 5
#: Lengths of word beginnings, most lexicon entries, and the fewest toxic documents that an entry must stand in.
BEGINNINGS, LEXICON_ENTRIES, LEAST_DOCUMENTS = (4, 5, 6, 7), 20_000, 3
#: Share of toxic documents among those with the term that makes it an entry.
MARKING = 0.8
FEATURES = [
    "insults", "insult_share", "marked", "marked_share", "begun", "begun_share", "near_reader", "capitals", "shouted",
    "exclamations", "punctuation", "obfuscated", "words",
]
_UPPER = byte_class("ABCDEFGHIJKLMNOPQRSTUVWXYZ", beyond_ascii=False)
_LETTER = _UPPER | byte_class("abcdefghijklmnopqrstuvwxyz")
_DIGIT = byte_class("0123456789", beyond_ascii=False)
_MARKS = byte_class("!\"'(),-.:;?", beyond_ascii=False)
_DISGUISE = byte_class("@$*#+|", beyond_ascii=False)


class ToxicityModel(NamedTuple):
    """The lexicon as sorted hashes, the trees, and their calibration; without trees all get ``prior``."""

    terms: np.ndarray
    trees: PipelineModel | None
    calibration: IsotonicRegressionModel | None
    prior: float


def _hashes(words: list[str]) -> np.ndarray:
    block = next(text_blocks(pa.array([" ".join(words)])))
    return np.unique(find_words(block, ALPHANUMERIC, fold=True).hash)


def _beginnings(block: Block, words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Words of more than ``length`` bytes, and a hash of their first ``length`` ones."""
    long = np.flatnonzero(words.end - words.start > length)
    start = words.start[long]
    return long, byte_hashes(block, start, start + length, fold=True) ^ np.uint64(length)


def _distinct_terms(block: Block) -> dict[str, pa.Array]:
    words = find_words(block, ALPHANUMERIC, fold=True)
    text, term = [words.text], [words.hash]
    for length in BEGINNINGS:
        of, key = _beginnings(block, words, length)
        text.append(words.text[of])
        term.append(key)
    text, term = np.concatenate(text), np.concatenate(term)
    order = np.lexsort((term, text))
    text, term = text[order], term[order]
    new = np.append(True, (text[1:] != text[:-1]) | (term[1:] != term[:-1]))[: len(text)]
    bounds = np.searchsorted(text[new], np.arange(block.n + 1)).astype(np.int32)
    return {"terms": pa.ListArray.from_arrays(pa.array(bounds), pa.array(term[new].astype(np.int64)))}


def _is_in(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
    if not len(table):
        return np.zeros(len(keys), bool)
    return table[np.minimum(np.searchsorted(table, keys), len(table) - 1)] == keys


def text_features(block: Block, terms: np.ndarray) -> dict[str, np.ndarray]:
    """The features of each text of a block; texts without words have 0 in all."""
    words = find_words(block, ALPHANUMERIC, fold=True)
    n = np.bincount(words.text, minlength=block.n)
    per = lambda flags: np.bincount(words.text[flags], minlength=block.n).astype(float)
    insult, reader, marked = _is_in(words.hash, _hashes(INSULTS)), _is_in(words.hash, _hashes(ADDRESSING)), _is_in(words.hash, terms)
    begun = np.zeros(len(insult), bool)
    for length in BEGINNINGS:
        of, key = _beginnings(block, words, length)
        begun[of] |= _is_in(key, terms)
    at, bad = np.flatnonzero(reader), np.flatnonzero(insult | marked | begun)
    near = np.zeros(len(insult), bool)
    if len(at):
        i = np.searchsorted(at, bad)
        for j in (np.maximum(i - 1, 0), np.minimum(i, len(at) - 1)):
            near[bad] |= (np.abs(at[j] - bad) <= NEAR) & (words.text[at[j]] == words.text[bad])
    upper = np.append(0, np.cumsum(_UPPER[block.data]))
    digit = np.append(0, np.cumsum(_DIGIT[block.data]))
    in_word = lambda sums: sums[words.end] - sums[words.start]
    size = words.end - words.start
    mixed = (in_word(digit) > 0) & (in_word(digit) < size)
    characters, share = np.maximum(np.diff(block.bounds), 1), np.maximum(n, 1)
    rate = lambda kind: counts(kind[block.data], block.bounds) / characters
    return {
        "insults": per(insult), "insult_share": per(insult) / share, "marked": per(marked), "marked_share": per(marked) / share,
        "begun": per(begun), "begun_share": per(begun) / share, "near_reader": per(near) / share,
        "capitals": counts(_UPPER[block.data], block.bounds) / np.maximum(counts(_LETTER[block.data], block.bounds), 1),
        "shouted": per((in_word(upper) == size) & (size > 2)) / share, "exclamations": rate(byte_class("!", False)),
        "punctuation": rate(_MARKS), "obfuscated": per(mixed) / share + rate(_DISGUISE), "words": np.log1p(n),
    }


def _with_features(docs: DataFrame, terms: np.ndarray, text: str) -> DataFrame:
    known = docs.sparkSession.sparkContext.broadcast(terms)
    compute = per_text(lambda block: text_features(block, known.value), ", ".join(f"{c}: double" for c in FEATURES))
    return docs.withColumn("_features", compute(text))


def _assembled(rows: DataFrame) -> DataFrame:
    fields = rows.select("*", *[F.col("_features")[c].alias(f"_{c}") for c in FEATURES]).drop("_features")
    return VectorAssembler(inputCols=[f"_{c}" for c in FEATURES], outputCol="_vector").transform(fields).drop(*[f"_{c}" for c in FEATURES])


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | bool = True, rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit lexicon, trees and calibration on up to ``rows`` labelled documents for which ``usable`` holds."""
    third = F.pmod(F.xxhash64("doc_id", F.lit("third")), F.lit(3)).alias("third")
    sample = labelled_sample(docs.where(F.lit(usable)), labels.where(F.lit(usable)), "toxic", rows).select("*", third).persist()
    try:
        found = {(r["third"], r["label"]): r["count"] for r in sample.groupBy("third", "label").count().collect()}
        total = sum(found.values())
        prior = sum(n for (_, label), n in found.items() if label) / total if total else 0.0
        if any(not found.get((part, label)) for part in range(3) for label in (0.0, 1.0)):
            return ToxicityModel(np.zeros(0, np.uint64), None, None, prior)
        seen = sample.where("third = 0").select("label", F.explode(per_text(_distinct_terms, "terms: array<bigint>")("text")["terms"]).alias("term"))
        counted = seen.groupBy("term").agg(F.sum("label").alias("toxic"), F.count("*").alias("n"))
        marking = counted.where((F.col("toxic") >= LEAST_DOCUMENTS) & (F.col("toxic") >= MARKING * F.col("n")))
        entries = marking.orderBy(F.desc("toxic"), "term").limit(LEXICON_ENTRIES).toPandas()["term"]
        terms = np.unique(entries.to_numpy(np.int64).astype(np.uint64))
        rest = _assembled(_with_features(sample.where("third > 0"), terms, "text")).select("third", "label", "_vector").persist()
        trees = GBTClassifier(featuresCol="_vector", labelCol="label", maxIter=12, maxDepth=3, stepSize=0.3, seed=1).fit(rest.where("third = 1"))
        raw = trees.transform(rest.where("third = 2")).select("label", vector_to_array("probability")[1].alias("_raw"))
        calibration = IsotonicRegression(featuresCol="_raw", labelCol="label", predictionCol="score").fit(raw)
        rest.unpersist()
        return ToxicityModel(terms, trees, calibration, prior)
    finally:
        sample.unpersist()


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score``, the calibrated probability that a text is toxic, and ``predicted`` (1 from 0.5 on).

    Null and empty texts are scored like texts without words. Columns of
    ``docs`` with these names are replaced.
    """
    docs = docs.drop("score", "predicted")
    if model.trees is None:
        scored = docs.withColumn("score", F.lit(float(model.prior)))
    else:
        raw = model.trees.transform(_assembled(_with_features(docs, model.terms, text)))
        raw = raw.withColumn("_raw", vector_to_array("probability")[1])
        scored = model.calibration.transform(raw).select(*docs.columns, "score")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
