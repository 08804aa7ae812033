"""Toxicity scores from two Kneser-Ney language models, one of toxic and one of ordinary texts.

A model rates a word by the word before it: the pair's discounted share of the pairs that begin alike,
plus what the word gets on its own. That is its discounted share of the class's words, plus a share of a
backoff distribution, which both models have in common and which counts in how many different contexts a
word occurs, not how often. Both models back off with the same weight, so a word or pair that neither
knows speaks for neither. Only their ratio is used, so the ratings need not add up to one.

Texts are judged by the mean log-likelihood ratio over all words, over the most toxic passage, and of the
most toxic word alone. A logistic curve turns both into a score. It is fitted on texts that the models have not seen, which also
pick the discount.

Words, pairs and contexts are counted exactly, by 64-bit hashes. The models are sorted files that workers
map into memory, so they grow with the corpus and need not fit into a worker's memory.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapmap.llm.words import ALPHANUMERIC, Words, hash_words, mix
from gapmap.storage import run_folder, write_and_reload

#: Discounts to choose from. A small corpus needs a small one; a large one silences chance finds.
DISCOUNTS = (0.9, 3.0, 9.0)
#: The same for pairs of words, which are rarer and so more often chance finds; the last one leaves none.
PAIR_DISCOUNTS = (4.0, 32.0, 1e9)
#: Words in a passage.
PASSAGE = 8
#: Numbers that a text is judged by.
EVIDENCE = 4
#: One in so many labelled ids fits the curve instead of the models, up to CURVE_ROWS; all others are counted.
CURVE_FOLD, CURVE_ROWS = 6, 15_000
#: Rows of a model that pass through the driver at a time, about.
PART_ROWS = 4_000_000

_COUNTS = "before long, word long, toxic int, ordinary int"


def _words_before(words: Words) -> np.ndarray:
    """The hash of the word before each, 0 for the first of a text."""
    before = np.concatenate([np.zeros(1, np.uint64), words.hashes[:-1]])
    before[words.bounds[:-1][np.diff(words.bounds) > 0]] = 0
    return before


def _pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + word)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per slice: toxic and ordinary texts that hold a word (`before` is null) or a pair of words."""
    for batch in batches:
        labels = batch.column(1).to_numpy()
        for at, words in hash_words(batch.column(0), ALPHANUMERIC):
            if not len(words.hashes):
                continue
            text = np.repeat(np.arange(len(words)), np.diff(words.bounds))
            toxic = labels[at : at + len(words)][text] == 1
            before = _words_before(words)
            for keys, pairs in ((words.hashes, False), (_pair_keys(before, words.hashes), True)):
                order = np.argsort(keys, kind="stable")
                new = np.concatenate([[True], np.diff(keys[order]) != 0])
                new_text = new | np.concatenate([[True], np.diff(text[order]) != 0])
                heads = np.flatnonzero(new)
                first = order[heads]
                columns = [pa.array(before[first].view(np.int64)) if pairs else pa.nulls(len(heads), pa.int64()), pa.array(words.hashes[first].view(np.int64))]
                columns += [pa.array(np.add.reduceat(new_text & of[order], heads, dtype=np.int32)) for of in (toxic, ~toxic)]
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _COUNTS.split(", ")])


def _open(name: str) -> np.ndarray:
    return np.load(SparkFiles.get(name), mmap_mode="r")


@dataclass(frozen=True)
class Lookup:
    """A table from hashes to numbers, in sorted files that every worker has a copy of."""

    name: str
    rows: int
    width: int

    def find(self, keys: np.ndarray) -> np.ndarray:
        """A row of numbers per key; zeros for a key that the table lacks."""
        if not self.rows or not len(keys):
            return np.zeros((len(keys), self.width), np.float32)
        asked, back = np.unique(keys, return_inverse=True)
        held = _open(f"{self.name}-keys.npy")
        at = np.minimum(np.searchsorted(held, asked), self.rows - 1)
        return np.where((held[at] == asked)[:, None], _open(f"{self.name}-values.npy")[at], np.float32(0))[back]


def _share(table: DataFrame) -> Lookup:
    """Hands a written table to all workers: a column of distinct hashes, then columns of numbers.

    The files lie where the session keeps those it hands out, and are gone when it ends.
    """
    key, rows = F.col(table.columns[0]), table.count()
    found = Lookup(f"toxicity-{uuid.uuid4().hex[:12]}", rows, len(table.columns) - 1)
    if not rows:
        return found
    paths = [SparkFiles.get(f"{found.name}-{part}.npy") for part in ("keys", "values")]
    keys = np.lib.format.open_memmap(paths[0], "w+", np.uint64, (rows,))
    values = np.lib.format.open_memmap(paths[1], "w+", np.float32, (rows, found.width))
    bits, at = (rows // PART_ROWS).bit_length(), 0
    for part in range(1 << bits):  # ranges of hashes in ascending order
        own = table.where(F.shiftrightunsigned(key, 64 - bits) == part) if bits else table
        columns = [c.to_numpy() for c in own.toArrow().columns]
        order = np.argsort(columns[0].view(np.uint64))
        keys[at : at + len(order)] = columns[0].view(np.uint64)[order]
        values[at : at + len(order)] = np.column_stack(columns[1:])[order]
        at += len(order)
    keys.flush()
    values.flush()
    for path in paths:
        table.sparkSession.sparkContext.addFile(path)
    return found


@dataclass(frozen=True)
class Scale:
    """What turns the counts of a word into its probabilities in both models."""

    discounts: tuple[float, float]
    totals: tuple[float, float]
    backoff: float
    pair_discount: float


def _reserved(counts: np.ndarray, times: np.ndarray, discount: float) -> float:
    """Share of a class's counts that the discount sets aside for backing off."""
    return float((np.minimum(counts, discount) * times).sum() / max((counts * times).sum(), 1))


def _scales(words: DataFrame) -> list[Scale]:
    """A scale for each of DISCOUNTS with each of PAIR_DISCOUNTS."""
    spread = [words.groupBy(F.col(c).cast("double").alias("n")).count().toArrow() for c in ("toxic", "ordinary")]  # a row per count
    (toxic, toxic_times), (ordinary, ordinary_times) = ([c.to_numpy() for c in s.columns] for s in spread)
    contexts = words.agg(F.sum("contexts")).first()[0] or 1
    scales = []
    for discount in DISCOUNTS:
        mass = _reserved(toxic, toxic_times, discount)
        low, high = 0.0, float(ordinary.max(initial=1))
        for _ in range(40):  # the ordinary discount that reserves the same mass
            middle = (low + high) / 2
            low, high = (middle, high) if _reserved(ordinary, ordinary_times, middle) < mass else (low, middle)
        totals = (max(float(toxic @ toxic_times), 1.0), max(float(ordinary @ ordinary_times), 1.0))
        scales += [Scale((discount, high), totals, max(mass, 1e-9) / float(contexts), pair) for pair in PAIR_DISCOUNTS]
    return scales


def _word_table(grams: DataFrame) -> DataFrame:
    """Per word its evidence in both classes and its distinct contexts.

    A word counts once per text. Where texts outnumber the contexts it was seen in, the counts shrink to
    those: copies of one text are no further evidence.
    """
    seen = grams.groupBy("word").agg(
        *(F.sum(F.when(F.col("before").isNull(), F.col(c))).alias(c) for c in ("toxic", "ordinary")),
        *(F.count_if(F.col("before").isNotNull() & (F.col(c) > 0)).alias(f"in_{c}") for c in ("toxic", "ordinary")),
        F.count("before").alias("contexts"),
    )
    fresh = F.least(F.lit(1.0), F.col("contexts") / (F.col("toxic") + F.col("ordinary")))
    return seen.select("word", *(F.round(F.least(F.col(c) * fresh, F.col(f"in_{c}")), 2).cast("float").alias(c) for c in ("toxic", "ordinary")), F.col("contexts").cast("float").alias("contexts"))


def _pair_table(grams: DataFrame) -> DataFrame:
    """Per pair its share of the pairs that begin alike, in both classes, and the share that one text has
    in the class which knows fewer of them.

    Both classes are discounted by a multiple of that last share, so that neither gains by its size.
    Pairs that even the smallest discount takes away entirely are left out.
    """
    pairs, classes = grams.where("before is not null"), ("toxic", "ordinary")
    after = pairs.groupBy("before").agg(*(F.sum(c).alias(f"all_{c}") for c in classes)).where("all_toxic > 0 and all_ordinary > 0")
    known = pairs.where(F.greatest(*classes) > min(PAIR_DISCOUNTS)).join(after, "before")
    one = (1 / F.least("all_toxic", "all_ordinary")).alias("one")
    known = known.select("before", "word", *((F.col(c) / F.col(f"all_{c}")).alias(c) for c in classes), one)
    return known.where(F.greatest(*classes) > min(PAIR_DISCOUNTS) * F.col("one")).select("before", "word", *(F.col(c).cast("float").alias(c) for c in (*classes, "one")))


def _key_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        before, word = (batch.column(i).to_numpy().view(np.uint64) for i in range(2))
        yield pa.RecordBatch.from_arrays([pa.array(_pair_keys(before, word).view(np.int64)), *batch.columns[2:]], ["pair", "toxic", "ordinary", "one"])


def log_ratios(words: Words, lookups: tuple[Lookup, Lookup], scales: list[Scale]) -> list[np.ndarray]:
    """Per scale log P(word | toxic) - log P(word | ordinary) of every word, given the one before it; 0
    for words that no labelled text holds."""
    own = lookups[0].find(words.hashes).astype(np.float64)
    pairs = lookups[1].find(_pair_keys(_words_before(words), words.hashes))
    known = own[:, 2] > 0
    found = []
    for scale in scales:
        likely = [np.maximum(own[:, c] - scale.discounts[c], 0) / scale.totals[c] + scale.backoff * own[:, 2] for c in range(2)]
        likely = [p + np.maximum(pairs[:, c] - scale.pair_discount * pairs[:, 2], 0) for c, p in enumerate(likely)]
        found.append(np.log(np.divide(likely[0], likely[1], out=np.ones(len(own)), where=known)))
    return found


def _evidence(lookups: tuple[Lookup, Lookup], scales: list[Scale], texts: pa.Array) -> np.ndarray:
    """Per text and scale: mean log ratio of all words, that of the most toxic passage, the highest of any word, and log(1 + words)."""
    out = np.zeros((len(texts), len(scales), EVIDENCE))
    for at, words in hash_words(texts, ALPHANUMERIC):
        for i, known in enumerate(log_ratios(words, lookups, scales)):
            out[at : at + len(words), i] = _judge(words, known)
    return out


def _judge(words: Words, known: np.ndarray) -> np.ndarray:
    """The evidence of each text, from the log ratios of its words."""
    out = np.zeros((len(words), EVIDENCE))
    text = np.repeat(np.arange(len(words)), np.diff(words.bounds))
    for back in range(1, min(PASSAGE, len(known))):  # a word speaks once in a passage, however often repeated
        known[back:][(words.hashes[back:] == words.hashes[:-back]) & (text[back:] == text[:-back])] = 0
    sums = np.concatenate([[0.0], np.cumsum(known, dtype=np.float64)])
    counts = np.diff(words.bounds)
    some = np.flatnonzero(counts)
    if not len(some):
        return out
    first = words.bounds[:-1]
    # a passage begins at every word; the last one of a text ends with it
    passages = np.maximum(counts - PASSAGE, 0) + (counts > 0)
    owner = np.repeat(np.arange(len(words)), passages)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(passages) - passages, passages)
    start = first[owner] + number
    end = np.minimum(start + PASSAGE, words.bounds[1:][owner])
    means = (sums[end] - sums[start]) / PASSAGE  # a short text has less evidence than a full passage
    out[some, 0] = (sums[words.bounds[1:]] - sums[first])[some] / counts[some]
    out[some, 1] = np.maximum.reduceat(means, (np.cumsum(passages) - passages)[some])
    out[some, 2] = np.maximum.reduceat(known, first[some])
    out[some, 3] = np.log1p(counts[some])
    return out


def _probability(evidence: np.ndarray, curve: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(evidence @ curve[:-1] + curve[-1], -30, 30)))


def _fit_curve(evidence: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Logistic regression by Newton's method: its log loss, and the coefficients with the constant last.

    Both classes weigh the same, however few toxic texts there are, so that they are not overlooked.
    """
    weights = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    x = np.column_stack([evidence, np.ones(len(evidence))])
    curve = np.zeros(x.shape[1])
    penalty = np.diag([0.01] * evidence.shape[1] + [1e-6])
    for _ in range(30):
        p = _probability(evidence, curve)
        step = np.linalg.solve((x * (weights * p * (1 - p))[:, None]).T @ x + penalty, x.T @ (weights * (p - labels)) + penalty @ curve)
        curve -= step / max(1.0, np.abs(step).max() / 5)
    p = _probability(evidence, curve)
    return float(-(weights * np.log(np.where(labels == 1, p, 1 - p))).mean()), curve


def train_toxicity(docs: DataFrame, labels: DataFrame, label_column: str, id_column: str = "doc_id", text_column: str = "text"):
    """Builds both models from labelled texts (1 toxic, 0 ordinary) and hands them to all workers.

    One in CURVE_FOLD ids, but at most CURVE_ROWS, is held back to fit the curve; the models count all others.

    Rows without id or label and ids with contradicting labels are left out. Where the texts kept for
    the curve are of one class only, every score is that class's share; without any it is 0.
    """
    key, label = F.col(f"`{id_column}`"), F.col(f"`{label_column}`").cast("int")
    agreed = labels.where(key.isNotNull()).groupBy(key.alias("id")).agg(F.min(label).alias("label"), F.max(label).alias("most"))
    agreed = agreed.where(F.col("label") == F.col("most")).select("id", "label", F.pmod(F.xxhash64("id"), F.lit(CURVE_FOLD)).alias("fold"))
    spark = docs.sparkSession
    agreed = write_and_reload(agreed, run_folder(spark, "toxicity-labels"))  # of known size: texts are shuffled only to meet many labels
    texts = docs.select(key.alias("id"), F.col(f"`{text_column}`").alias("text"))
    fold = agreed.where("fold = 0").orderBy(F.xxhash64("id"), "id").limit(CURVE_ROWS)
    fold = write_and_reload(fold, run_folder(spark, "toxicity-curve"))
    counts = texts.join(agreed.join(F.broadcast(fold), "id", "left_anti"), "id").select("text", "label").mapInArrow(_count_grams, _COUNTS)
    grams = write_and_reload(counts.groupBy("before", "word").agg(*(F.sum(c).alias(c) for c in ("toxic", "ordinary"))), run_folder(spark, "toxicity-grams"))
    words = write_and_reload(_word_table(grams), run_folder(spark, "toxicity-words"))
    pairs = _pair_table(grams).mapInArrow(_key_pairs, "pair long, toxic float, ordinary float, one float")
    lookups = (_share(words), _share(write_and_reload(pairs, run_folder(spark, "toxicity-pairs"))))
    scales = _scales(words)

    @F.arrow_udf("array<double>")
    def evidence(texts: pa.Array) -> pa.Array:
        return pa.array(list(_evidence(lookups, scales, texts).reshape(len(texts), -1)), pa.list_(pa.float64()))

    rows = texts.join(F.broadcast(fold), "id").select("label", evidence("text").alias("evidence")).toArrow()
    truth, seen = rows["label"].to_numpy(), np.array(rows["evidence"].to_pylist()).reshape(-1, len(scales), EVIDENCE)
    if len(np.unique(truth)) < 2:
        share = float(truth.mean()) if len(truth) else 0.0
        return lookups, scales[0], np.array([0.0] * EVIDENCE + [np.log((share + 1e-12) / (1 - share + 1e-12))])
    curves = [_fit_curve(seen[:, i], truth) for i in range(len(scales))]
    best = min(range(len(curves)), key=lambda i: curves[i][0])
    return lookups, scales[best], curves[best][1]


def toxicity_score(text: Column, model) -> Column:
    """Probability (0 to 1) that each whole text is toxic; a null text counts as empty."""
    lookups, scale, curve = model

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(_probability(_evidence(lookups, [scale], texts)[:, 0], curve))

    return score(text)
