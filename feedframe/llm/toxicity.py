"""Toxicity scores by a convolutional text classifier trained in numpy.

A word's embedding is the sum of three hashed rows: two for the word, which keeps chance collisions weak, and one for
its first letters, which carries over to inflected forms. Filters over one, two and three words are max-pooled over
the whole text. The classifier is fitted on the driver on a bounded, balanced sample of labelled documents; scoring
runs in the tasks over every whole text. Only the text makes the score. The decision threshold may differ by language.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from sys import intern

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.llm.texts import text_or_empty
from feedframe.session import read_table

ROWS, SIZE, FILTERS, WIDTHS = 1 << 18, 8, 8, (1, 2, 3)
_MARKS = ".,;:!?\"'()[]|*%&$#"


def word_rows(token: str) -> tuple[int, int, int]:
    """The rows of a word's three embeddings."""
    word = token.strip(_MARKS)
    whole = xxhash.xxh64_intdigest(word.encode("utf-8", "replace"))
    return whole % ROWS, whole // ROWS % ROWS, xxhash.xxh64_intdigest(word[:4].encode("utf-8", "replace")) % ROWS


@dataclass
class TextCnn:
    """The classifier's weights; ``thresholds`` holds the decision threshold by language, '' for any other."""

    embeddings: np.ndarray = field(default_factory=lambda: np.random.default_rng(7).normal(0, 0.02, (3, ROWS, SIZE)).astype("f4"))
    filters: np.ndarray = field(default_factory=lambda: np.random.default_rng(8).normal(0, 0.5, (SIZE, sum(WIDTHS), FILTERS)).astype("f4"))
    biases: np.ndarray = field(default_factory=lambda: np.full((len(WIDTHS), FILTERS), 0.1, "f4"))
    weights: np.ndarray = field(default_factory=lambda: np.random.default_rng(9).normal(0, 0.5, (len(WIDTHS), FILTERS)).astype("f4"))
    offset: float = 0.0
    thresholds: dict[str, float] = field(default_factory=lambda: {"": 0.7})

    def pooled(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's largest value over the text, given its words' embeddings, and where it lies."""
        padded = np.concatenate([words, np.zeros((max(WIDTHS), SIZE), "f4")])
        parts = (padded @ self.filters.reshape(SIZE, -1)).reshape(len(padded), sum(WIDTHS), FILTERS)
        best, places, at, n = [], [], 0, len(padded) - max(WIDTHS) + 1
        for width in WIDTHS:
            total = parts[:n, at]
            for i in range(1, width):
                total = total + parts[i : n + i, at + i]
            place = total.argmax(axis=0)
            best.append(total[place, np.arange(FILTERS)])
            places.append(place)
            at += width
        return np.array(best) + self.biases, np.array(places)

    def score(self, words: np.ndarray) -> float:
        logit = float((np.maximum(self.pooled(words)[0], 0) * self.weights).sum()) + self.offset
        return 1 / (1 + float(np.exp(-np.clip(logit, -30, 30))))

    def _start_from_counts(self, tokens: list[list[str]], labels: list[int]) -> None:
        """Let the first embedding dimension say how much more often words and their first letters occur in label 1."""
        total = np.bincount(labels, minlength=2)
        for cut, tables in ((None, (0, 1)), (4, (2,))):
            toxic = Counter(t for some, y in zip(tokens, labels, strict=True) if y for t in {t[:cut] for t in some})
            toxic = Counter({t: n for t, n in toxic.items() if n > 2})
            clean = Counter(t for some, y in zip(tokens, labels, strict=True) if not y for t in {t[:cut] for t in some} if t in toxic)
            for token, ones in toxic.items():
                excess = np.log((ones + 0.5) / ((clean[token] + 0.5) * total[1] / total[0] + 0.5))
                row = word_rows(token)
                for k in tables:
                    self.embeddings[k, row[k], 0] = max(0.0, excess) / 3
        self.filters[0, 0, 0] = self.weights[0, 0] = 2.0
        self.offset = -2.0

    def fit(self, texts: list[str], labels: list[int], epochs: int = 6, rate: float = 0.1) -> None:
        """Adagrad over single texts; only the rows and filters behind a maximum change.

        Words of a single text are left out, and each pass leaves out a third of the others, so that the filters
        learn what toxic texts share instead of remembering each text by a word of its own. The rarer class counts
        for more, up to twice.
        """
        tokens = [[intern(t.strip(_MARKS)) for t in x.lower().split()] for x in texts]
        texts_with = Counter(t for some in tokens for t in set(some))
        self._start_from_counts(tokens, labels)
        known = {t: word_rows(t) for t, n in texts_with.items() if n > 1}
        rows = [np.array([known[t] for t in some if t in known], int).reshape(-1, 3) for some in tokens]
        share = sum(labels) / len(labels)
        weight = {0: min(2.0, max(1.0, share / (1 - share))), 1: min(2.0, max(1.0, (1 - share) / share))}
        seen = {name: np.full_like(getattr(self, name), 0.01) for name in ("embeddings", "filters", "biases", "weights")}
        shuffle, seen_offset = np.random.default_rng(10), 0.01

        def move(name: str, at: tuple, gradient: np.ndarray) -> None:
            np.add.at(seen[name], at, gradient**2)
            np.subtract.at(getattr(self, name), at, rate * gradient / np.sqrt(seen[name][at]))

        for _ in range(epochs):
            for i in shuffle.permutation(len(texts)):
                mine = rows[i][shuffle.random(len(rows[i])) > 1 / 3]
                words = sum(self.embeddings[k, mine[:, k]] for k in range(3)) if len(mine) else np.zeros((0, SIZE), "f4")
                values, places = self.pooled(words)
                active = np.maximum(values, 0)
                logit = np.clip((active * self.weights).sum() + self.offset, -30, 30)
                error = np.float32((1 / (1 + np.exp(-logit)) - labels[i]) * weight[labels[i]])
                if abs(error) < 0.01:
                    continue
                back = error * self.weights * (values > 0)
                move("weights", (...,), error * active)
                move("biases", (...,), back)
                seen_offset += float(error) ** 2
                self.offset -= rate * float(error) / seen_offset**0.5
                at = 0
                for w, width in enumerate(WIDTHS):
                    for j in range(width):
                        place = places[w] + j
                        real = np.flatnonzero((place < len(mine)) & (back[w] != 0))
                        if len(real):
                            old = self.filters[:, at + j, real].T.copy()
                            move("filters", (slice(None), at + j, real), words[place[real]].T * back[w, real])
                            for k in range(3):
                                move("embeddings", (k, mine[place[real], k]), old * back[w, real, None])
                    at += width


class TextScorer:
    """Scores texts, keeping the embeddings of words already met, up to ``limit`` of them."""

    def __init__(self, model: TextCnn, limit: int = 500_000):
        self.model, self.limit = model, limit
        self.numbers: dict[str, int] = {}
        self.vectors = np.zeros((1024, SIZE), "f4")

    def __call__(self, text: str) -> float:
        tokens = text.lower().split()
        new = [t for t in dict.fromkeys(tokens) if t not in self.numbers]
        if len(self.numbers) + len(new) > self.limit:
            self.numbers, new = {}, list(dict.fromkeys(tokens))
        if new:
            first = len(self.numbers)
            self.numbers.update(zip(new, range(first, first + len(new)), strict=True))
            if len(self.numbers) > len(self.vectors):
                self.vectors = np.concatenate([self.vectors, np.zeros((max(len(self.vectors), len(new)), SIZE), "f4")])
            rows = np.array([word_rows(t) for t in new])
            self.vectors[first : first + len(new)] = sum(self.model.embeddings[k, rows[:, k]] for k in range(3))
        return self.model.score(self.vectors[np.fromiter(map(self.numbers.__getitem__, tokens), np.int64, len(tokens))])


def train_classifier(docs: DataFrame, labels: DataFrame, most: int = 6000, most_chars: int = 10_000) -> TextCnn:
    """Fit a classifier on labelled documents.

    ``labels`` has doc_id and toxic (0 or 1; null: no label). Of the texts of up to ``most_chars`` characters, up to
    ``most`` / 2 of each class are drawn by the hash of their id, so the driver's memory stays bounded. A fifth of them
    is held back to choose the threshold of each language. If the labels have one class only, every text gets its score,
    and 0 without labels; a class that is labelled but has no text to learn from is an error.
    """
    known = labels.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    language = F.coalesce(F.col("lang"), F.lit("")) if "lang" in docs.columns else F.lit("")
    texts = docs.select("doc_id", text_or_empty("text").alias("text"), language.alias("lang")).where(F.length("text") <= most_chars)
    usable = known.join(texts.select("doc_id"), "doc_id", "left_semi")
    drawn = [usable.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most // 2) for y in (0, 1)]
    found = texts.join(F.broadcast(drawn[0].union(drawn[1])), "doc_id")
    sample = found.toPandas().sort_values(["doc_id", "text"], ignore_index=True)
    model = TextCnn()
    if sample["toxic"].nunique() < 2:
        missing = {r["toxic"] for r in known.select("toxic").distinct().collect()} - set(sample["toxic"])
        if missing:
            raise ValueError(f"no text of up to {most_chars} characters has the label toxic = {min(missing)}")
        model.weights[:] = 0
        model.offset = 10.0 if len(sample) and sample["toxic"][0] == 1 else -10.0
        return model
    held = sample.index % 5 == 0
    model.fit(sample["text"][~held].tolist(), sample["toxic"][~held].tolist())
    score = TextScorer(model)
    checked = sample[held].assign(score=[score(x) for x in sample["text"][held]])
    model.thresholds |= {lang: _threshold(some) for lang, some in checked.groupby("lang") if lang}
    return model


def _threshold(scored: pd.DataFrame, usual: float = 0.7) -> float:
    """The threshold with the fewest wrong decisions, the nearest to the usual one; that one without both classes."""
    if scored["toxic"].nunique() < 2:
        return usual
    choices = np.linspace(0.5, 0.9, 9)
    wrong = [((scored["score"] >= c) != (scored["toxic"] == 1)).sum() for c in choices]
    return float(min(zip(wrong, abs(choices - usual), choices, strict=True))[2])


def toxicity_score(model: TextCnn, text: str = "text", known: int = 500_000) -> Column:
    """The score of the text column, 0 to 1; a null text counts as empty. Each worker remembers up to ``known`` words."""
    sent = SparkSession.getActiveSession().sparkContext.broadcast(model)  # a fixed size, whatever the data

    @F.pandas_udf("double")
    def score(many: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = TextScorer(sent.value, known)
        for texts in many:
            yield pd.Series([scorer(x) for x in texts], dtype="float64")

    return score(text_or_empty(text))


def is_toxic(model: TextCnn, score: Column, lang: Column) -> Column:
    """Whether a score reaches the threshold of the document's language."""
    least = F.lit(model.thresholds[""])
    for name, threshold in model.thresholds.items():
        if name:
            least = F.when(lang == name, F.lit(threshold)).otherwise(least)
    return score >= least


def without_toxic(docs: DataFrame, model: TextCnn, known: int = 500_000) -> DataFrame:
    """The documents that the classifier does not reject, with all their columns."""
    lang = F.col("lang") if "lang" in docs.columns else F.lit("")
    scored = docs.withColumn("_toxicity", toxicity_score(model, known=known))
    return scored.where(~is_toxic(model, F.col("_toxicity"), lang)).select(*docs.columns)


def corpus_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document by a classifier fitted on two thirds of the labels.

    ``held_out`` marks the documents whose labels were not used; ``flagged`` is the decision by language threshold.
    """
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train_classifier(docs, labels.where(~held_out))
    scored = docs.select("doc_id", "lang", held_out.alias("held_out"), toxicity_score(model).alias("score"))
    predicted = (F.col("score") >= 0.7).cast("int").alias("predicted")
    return scored.select("doc_id", "held_out", "score", predicted, is_toxic(model, F.col("score"), F.col("lang")).alias("flagged"))
