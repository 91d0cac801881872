"""Document quality from two classifiers that teach each other.

One classifier sees what a text says and how (content), the other where the page comes from
and how it is laid out (metadata). Both start from the labelled documents. In each round
either one labels the documents it is most sure of for the other, unless that one leans the
other way, so documents without labels help too. At the end a small model, fitted on labelled documents that neither saw,
turns both views into one calibrated probability.

A good document is of good quality and not toxic. One insult can make a long text toxic, so
the content view also has the strongest hint of any single word. Words give hints if clearly
more of the other labelled documents than of the good ones have them.

Fitting uses a bounded sample, ``most_labelled`` and ``most_unlabelled`` documents chosen by
a hash of doc_id, of which only the numbers below reach the driver. Every document is scored.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 4
SHARE_TAUGHT = 0.1  # of the unlabelled sample, by each view in each round
SURE = 0.95
PLACES = 16  # columns that source and language are hashed to
MOST_HINTS = 1_000  # words
CLEAR = 4.0  # standard deviations between the shares of documents that have a word
WORD = re.compile(r"[^\W\d_]+")


def distinct_words(text: str) -> set[str]:
    return set(WORD.findall(text.lower()))


def content_view(text: str, hints: dict[str, float]) -> list[float]:
    """Shares that describe the words and signs of a text, and its strongest hint."""
    data = text.encode("utf-8", "surrogatepass")
    signs = np.bincount(np.frombuffer(data, np.uint8), minlength=256) / max(len(data), 1)
    words = text.split()
    n = max(len(words), 1)
    again = sum(a == b for a, b in zip(words, words[1:])) / n
    bare = sum(w.isalpha() for w in words) / n
    hint = max((hints[w] for w in hints.keys() & distinct_words(text)), default=0.0)
    other = 1 - signs[48:58].sum() - signs[65:91].sum() - signs[97:123].sum() - signs[128:].sum() - signs[[32, 10, 13, 9]].sum()
    return [len(set(words)) / n, again, min(len(text) / n, 40.0) / 10, signs[65:91].sum(), signs[48:58].sum(),
            other, bare, signs[124], signs[33], float(not words), hint, hint ** 2]


def metadata_view(text: str, source: str, lang: str) -> list[float]:
    """Origin, language, length and layout of a page."""
    lines, size = text.count("\n") + 1, len(text)
    hashed = [0.0] * PLACES
    for name in ("source " + source, "lang " + lang):
        hashed[crc32(name.encode("utf-8", "surrogatepass")) % PLACES] += 1.0
    return [np.log1p(size), np.log(lines), np.log1p(size / lines), float(text[:1].islower()), *hashed]


def _views(text: pd.Series, source: pd.Series, lang: pd.Series, hints: dict[str, float]) -> tuple[np.ndarray, np.ndarray]:
    rows = [("" if t is None else t, s or "", l or "") for t, s, l in zip(text, source, lang)]
    return (np.array([content_view(t, hints) for t, _, _ in rows]).reshape(len(rows), -1),
            np.array([metadata_view(*row) for row in rows]).reshape(len(rows), -1))


@dataclass
class Logistic:
    """Logistic regression on standardised columns, fitted by Newton steps."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, penalty: float = 0.1) -> Logistic:
        own = cls(x.mean(0), x.std(0) + 1e-6, np.zeros(x.shape[1] + 1))
        z = own._scaled(x)
        keep = np.diag([*[penalty] * x.shape[1], 1e-6])
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(z @ own.weights, -30, 30)))
            step = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + keep, z.T @ (y - p) - keep @ own.weights)
            own.weights = own.weights + step
            if np.abs(step).max() < 1e-6:
                break
        return own

    def _scaled(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.clip((x - self.mean) / self.spread, -8, 8), np.ones(len(x))])

    def margin(self, x: np.ndarray) -> np.ndarray:
        return np.clip(self._scaled(x) @ self.weights, -15, 15)

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margin(x)))


@dataclass
class QualityModel:
    content: Logistic
    metadata: Logistic
    both: Logistic
    hints: dict[str, float]

    def scores(self, content: np.ndarray, metadata: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        margins = np.column_stack([self.content.margin(content), self.metadata.margin(metadata)])
        return self.content.probability(content), self.metadata.probability(metadata), self.both.probability(margins)


def co_train(views: tuple[np.ndarray, np.ndarray], labels: np.ndarray, held: np.ndarray, hints: dict[str, float]) -> QualityModel | None:
    """Fit both views, and their combination on the ``held`` rows; ``labels`` are 1, 0, or NaN where unknown.

    None if the labels do not hold both kinds.
    """
    known = ~np.isnan(labels)
    held, taught = np.flatnonzero(known & held), np.flatnonzero(known & ~held)
    if len({*labels[taught]}) < 2 or len({*labels[held]}) < 2:
        return None
    pool = np.flatnonzero(np.isnan(labels))
    seen = [dict(zip(taught, labels[taught])) for _ in views]
    models = []
    for round_ in range(ROUNDS + 1):
        models = [Logistic.fit(v[list(s)], np.array(list(s.values()))) for v, s in zip(views, seen)]
        if round_ == ROUNDS or not len(pool):
            break
        sure = [model.probability(view[pool]) for model, view in zip(models, views)]
        agreed = (sure[0] > 0.5) == (sure[1] > 0.5)
        for k, p in enumerate(sure):
            surest = np.argsort(-np.abs(p - 0.5), kind="stable")[:max(1, int(len(pool) * SHARE_TAUGHT))]
            for at in surest[agreed[surest] & (np.abs(p[surest] - 0.5) >= SURE - 0.5)]:
                seen[1 - k].setdefault(pool[at], float(p[at] > 0.5))
    margins = np.column_stack([m.margin(v[held]) for m, v in zip(models, views)])
    return QualityModel(*models, Logistic.fit(margins, labels[held]), hints)


def word_hints(docs: DataFrame) -> dict[str, float]:
    """Words that speak against a document, from ``docs`` (text, good 0/1), and how strongly.

    The strength is the logarithm of how many times more common the word is among documents
    that are not good. At most ``MOST_HINTS`` words are kept, the clearest first.
    """
    @F.pandas_udf("array<string>")
    def words(text: pd.Series) -> pd.Series:
        return text.map(lambda t: sorted(distinct_words(t)))

    sizes = docs.agg(F.sum("good").alias("good"), F.count("good").alias("n")).first()
    good, other = sizes["good"] or 0, sizes["n"] - (sizes["good"] or 0)
    if not good or not other:
        return {}
    found = (docs.where("text IS NOT NULL").select("good", F.explode(words("text")).alias("word"))
             .groupBy("word").agg(F.sum("good").alias("a"), F.sum(1 - F.col("good")).alias("b")))
    share = (F.col("a") + F.col("b") + 1) / (good + other + 2)
    clear = (F.col("b") / other - F.col("a") / good) / F.sqrt(share * (1 - share) * (1 / good + 1 / other))
    strength = F.log((F.col("b") + 0.5) / (other + 1)) - F.log((F.col("a") + 0.5) / (good + 1))
    kept = found.select("word", strength.alias("strength"), clear.alias("clear")).where(F.col("clear") >= CLEAR)
    return {r["word"]: r["strength"] for r in kept.orderBy(F.desc("clear"), "word").limit(MOST_HINTS).collect()}


def fit_quality(docs: DataFrame, labels: DataFrame, most_labelled: int = 8_000, most_unlabelled: int = 8_000) -> QualityModel | None:
    """Fit on a sample of ``docs`` (doc_id, text, source, lang) and ``labels`` (doc_id, quality, toxic).

    A document labelled more than once is good if any label says good quality and none says toxic.
    """
    toxic = F.coalesce(F.max("toxic") == 1, F.lit(False))
    known = (labels.where("quality IN (0, 1) OR toxic = 1").groupBy("doc_id")
             .agg(F.when(toxic, 0.0).otherwise(F.max(F.when(F.col("quality").isin(0, 1), F.col("quality")))).alias("good")))
    docs = docs.select("doc_id", "text", "source", "lang")
    ids = docs.select("doc_id").where("doc_id IS NOT NULL").distinct().join(known, "doc_id", "left")
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    sample = (ids.where("good IS NOT NULL").orderBy(*order).limit(most_labelled)
              .unionByName(ids.where("good IS NULL").orderBy(*order).limit(most_unlabelled))
              .withColumn("held", F.pmod(F.xxhash64("doc_id", F.lit("held")), F.lit(5)) == 0))

    # The sample has a fixed bound, so it can be sent to every task.
    chosen = docs.join(F.broadcast(sample), "doc_id")
    hints = word_hints(chosen.where("good IS NOT NULL AND NOT held"))

    @F.pandas_udf("struct<content:array<double>,metadata:array<double>>")
    def views(text: pd.Series, source: pd.Series, lang: pd.Series) -> pd.DataFrame:
        content, metadata = _views(text, source, lang, hints)
        return pd.DataFrame({"content": list(content), "metadata": list(metadata)})

    rows = chosen.select("doc_id", "good", "held", views("text", "source", "lang").alias("v")).collect()
    rows.sort(key=lambda r: (r["doc_id"], r["v"]["content"], r["v"]["metadata"]))
    if not rows:
        return None
    good = np.array([np.nan if r["good"] is None else r["good"] for r in rows])
    return co_train((np.array([r["v"]["content"] for r in rows]), np.array([r["v"]["metadata"] for r in rows])),
                    good, np.array([r["held"] for r in rows]), hints)


def quality_of(model: QualityModel | None) -> Column:
    """Scores of a row with text, source and lang: struct of content, metadata and quality.

    ``quality`` is the calibrated probability that the document is good and not toxic. NULL counts as an
    empty text or name. Without a model all scores are NULL.
    """
    kind = "struct<content:double,metadata:double,quality:double>"
    if model is None:
        return F.struct(*[F.lit(None).cast("double").alias(c) for c in ("content", "metadata", "quality")])

    @F.pandas_udf(kind)
    def scored(text: pd.Series, source: pd.Series, lang: pd.Series) -> pd.DataFrame:
        content, metadata, quality = model.scores(*_views(text, source, lang, model.hints))
        return pd.DataFrame({"content": content, "metadata": metadata, "quality": quality})

    return scored("text", "source", "lang")


def score_documents(docs: DataFrame, labels: DataFrame, least_quality: float = 0.5, **bounds: int) -> DataFrame:
    """``docs`` with content, metadata, quality and accepted (quality >= ``least_quality``).

    Needs doc_id, text, source and lang; other columns pass through, and ones of the added
    names are replaced. Where the labels do not hold both kinds, nothing can be learned:
    scores are NULL and every document is accepted.
    """
    scores = quality_of(fit_quality(docs, labels, **bounds))
    return (docs.withColumn("_scores", scores)
            .withColumns({c: F.col("_scores")[c] for c in ("content", "metadata", "quality")}).drop("_scores")
            .withColumn("accepted", F.coalesce(F.col("quality") >= least_quality, F.lit(True))))
