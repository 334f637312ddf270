"""Toxicity as an ordinal grade: cumulative-link regression on the words of a text.

One weighted sum of word counts places a text on a scale; ordered thresholds cut the scale into
severity grades.  The grades share the weights and differ only in the threshold, so few severe
examples suffice.  The expected grade is the text's severity.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.llm.components import saved
from tablegate.sources.tables import table_path

SAMPLE = 12_000    # labelled texts the model is fitted on, about
MIN_TEXTS = 5      # texts of the sample that must hold a feature
MAX_WORDS = 4_000  # features kept: those whose share differs most between toxic and other texts
WORDS = re.compile(r"[^\W\d_]+")


WORD_CACHE = 500_000


def forms(word: str) -> list[str]:
    """The features of a word: itself and its beginnings, which inflected forms of a word share."""
    return [word, *(word[:n] + "*" for n in (4, 5, 6) if len(word) > n)]


def features_of(text: str | None) -> dict[str, int]:
    """How often each feature occurs in a text."""
    counts: Counter[str] = Counter()
    for word, n in Counter(WORDS.findall((text or "").lower())).items():
        for form in forms(word):
            counts[form] += n
    return dict(counts)


@dataclass
class Sample:
    """Graded texts: `count[i]` times, text `text[i]` has feature `feature[i]`."""

    features: list[str]
    text: np.ndarray
    feature: np.ndarray
    count: np.ndarray
    grades: np.ndarray


@dataclass
class Severity:
    """A fitted model: a weight for each feature that matters, and the thresholds between grades."""

    weights: dict[str, float]
    thresholds: np.ndarray
    _known: dict[str, list[str]] = field(default_factory=dict)  # by word, its features with a weight

    @classmethod
    def fit(cls, sample: Sample, penalty: float = 1e-3, steps: int = 400) -> Severity:
        """Fit to feature counts and grades 0, 1, ... by accelerated proximal gradient with an L1 penalty."""
        words, row, column, grades = sample.features, sample.text, sample.feature, sample.grades
        value = np.log1p(sample.count)
        n, top = max(len(grades), 1), int(grades.max(initial=0))
        ahead = lambda w: np.bincount(row, value * w[column], n)
        back = lambda r: np.bincount(column, value * r[row], len(words))
        above = np.array([(grades >= k).mean() for k in range(1, top + 1)]).clip(1e-6, 1 - 1e-6) if len(grades) else np.empty(0)
        cuts = np.log((1 - above) / above)
        if not words or not top:
            return cls({}, cuts)
        norm = np.ones(len(words))
        for _ in range(20):
            norm = back(ahead(norm / np.linalg.norm(norm)))
        rate = 2 * n / max(np.linalg.norm(norm), 1e-9)
        sigmoid = lambda x: 1 / (1 + np.exp(-x.clip(-40, 40)))
        low = np.maximum(grades - 1, 0)
        high = np.minimum(grades, top - 1)
        w = look = np.zeros(len(words))
        for step in range(steps):
            eta = ahead(look)
            # P(grade) is a difference of two sigmoids, whose negative logarithm has slope `over - under` in eta
            over = np.where(grades > 0, sigmoid(eta - cuts[low]), 1.0)
            under = np.where(grades < top, sigmoid(cuts[high] - eta), 1.0)
            new = look - rate * back(over - under) / n
            new = np.sign(new) * np.maximum(np.abs(new) - rate * penalty, 0)
            look, w = new + step / (step + 3) * (new - w), new
            eta = ahead(w)
            for k in range(top):  # move to where the expected share above the threshold is the observed one
                share = sigmoid(eta - cuts[k])
                cuts[k] += 0.5 * (share.mean() - above[k]) / max((share * (1 - share)).mean(), 1e-3)
            cuts = np.maximum.accumulate(cuts)
        return cls({words[i]: float(w[i]) for i in np.flatnonzero(w)}, cuts)

    def above(self, text: str | None) -> np.ndarray:
        """The probabilities that the text's grade is at least 1, 2, ..."""
        if len(self._known) > WORD_CACHE:
            self._known.clear()
        counts: Counter[str] = Counter()
        for word in WORDS.findall((text or "").lower()):
            if (found := self._known.get(word)) is None:
                found = self._known[word] = [f for f in forms(word) if f in self.weights]
            if found:
                counts.update(found)
        eta = sum(self.weights[f] * np.log1p(n) for f, n in counts.items())
        return 1 / (1 + np.exp(np.clip(self.thresholds - eta, -700, 700)))


def graded_sample(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text",
                  toxic: str = "toxic") -> Sample:
    """Feature counts and severity grades of about SAMPLE labelled texts, picked by a hash of their id.

    The labels only tell toxic texts (1) from others (0).  The grades come from the texts: a
    toxic text is of grade 1, and of grade 2 if it holds more than the median number of words
    that are at home in toxic texts, that is four fifths of the texts with them are toxic.
    """
    known = labels.select(F.col(f"`{id}`").alias("_id"), F.col(f"`{toxic}`").cast("int").alias("toxic")).where("_id IS NOT NULL AND toxic IS NOT NULL").distinct()
    share = min(1.0, SAMPLE / max(known.count(), 1))
    picked = known.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < share * 1_000_000)

    @F.pandas_udf("map<string, int>")
    def counted(texts: pd.Series) -> pd.Series:
        return texts.map(features_of)

    whole = docs.select(F.col(f"`{id}`").alias("doc"), F.col(f"`{text}`").alias("text"))
    texts = saved(whole.join(picked, F.col("doc") == F.col("_id")).select("_id", "toxic", counted("text").alias("words")))
    size, bad = texts.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    words = (texts.select("toxic", F.explode(F.map_keys("words")).alias("word")).groupBy("word")
             .agg(F.count("*").alias("n"), F.sum("toxic").alias("bad")).where(F.col("n") >= MIN_TEXTS))
    difference = F.abs(F.col("bad") / max(bad, 1) - (F.col("n") - F.col("bad")) / max(size - bad, 1))
    features = {r.word: r.bad >= 0.8 * r.n for r in words.orderBy(difference.desc(), "word").limit(MAX_WORDS).collect()}

    number = {word: i for i, word in enumerate(features)}

    @F.pandas_udf("binary")
    def numbered(words: pd.Series) -> pd.Series:
        return words.map(lambda counts: np.array([(number[w], n) for w, n in dict(counts).items() if w in number], "<i4").tobytes())

    rows = texts.select("_id", "toxic", numbered("words").alias("words")).toPandas().sort_values(["_id", "toxic"])
    cells = [np.frombuffer(packed, "<i4").reshape(-1, 2) for packed in rows.words]
    feature, count = np.concatenate([np.empty((0, 2), np.int32), *cells]).T
    text = np.repeat(np.arange(len(cells)), [len(c) for c in cells])
    at_home = np.array(list(features.values()), bool)
    abuse = np.bincount(text, count * at_home[feature] if len(feature) else None, len(cells))
    grades = rows.toxic.to_numpy(np.int64).copy()
    if grades.any():
        grades += (grades == 1) & (abuse > np.median(abuse[grades == 1]))
    return Sample(list(features), text, feature, count, grades)


def grade(docs: DataFrame, model: Severity, text: str = "text") -> DataFrame:
    """Add columns severity (the expected grade), grade (the likeliest) and toxic (a grade above 0 is likelier).

    A null or empty text holds no word that could raise its grade.  Columns that already have
    these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("severity double, grade int, toxic boolean")
    def graded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            above = [shared.value.above(t) for t in texts]
            chances = [-np.diff(np.r_[1.0, a, 0.0]) for a in above]
            yield pd.DataFrame({"severity": [float(a.sum()) for a in above], "grade": [int(c.argmax()) for c in chances],
                                "toxic": [bool(len(a) and a[0] > 0.5) for a in above]})

    found = docs.withColumn("_graded", graded(F.col(f"`{text}`")))
    return found.withColumns({c: F.col(f"_graded.{c}") for c in ("severity", "grade", "toxic")}).drop("_graded")


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's severity of toxicity, learned from the labelled ones."""
    docs = spark.read.parquet(table_path(tables, "documents")).select("doc_id", "text")
    model = Severity.fit(graded_sample(docs, spark.read.parquet(table_path(tables, "labels"))))
    return grade(docs, model).drop("text")
