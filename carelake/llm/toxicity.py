"""Toxicity by cumulative-link ordinal regression.

The model gives each document the odds of reaching each severity grade:
P(grade >= k) = sigmoid(w . x - cut_k).  All grades share the weights w and
differ in their ordered cut points.  The features x say which of the
vocabulary's words the whole text holds.  The expected severity is the sum of
the P(grade >= k).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.context import RunContext
from carelake.llm.text import whole_text, without, words

RESULT = ("severity", "p_toxic", "grade", "toxic")


@dataclass(frozen=True)
class OrdinalModel:
    """Word weights shared by all grades, and one cut point for each grade above 0."""

    weights: dict[bytes, float]
    cuts: tuple[float, ...]

    def reach(self, text: str) -> np.ndarray:
        """Probability of each grade from 1 upwards being reached."""
        score = sum(self.weights[w] for w in self.weights.keys() & set(words(text)))
        return 1 / (1 + np.exp(np.clip(np.array(self.cuts) - score, -50, 50)))


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str, max_rows: int) -> DataFrame:
    """Labelled documents, about ``max_rows`` at most, chosen by a hash of the
    identifier.  Only the bounded label side is sent to the tasks."""
    known = labels.filter(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    share = min(1.0, max_rows / max(1, known.count()))
    chosen = known.filter(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < int(share * 1_000_000))
    chosen = chosen.groupBy(id_col).agg(F.max(F.col(label_col).cast("int")).alias("label"))
    return without(docs, "label").join(F.broadcast(chosen), id_col)


def fit_ordinal(x_row: np.ndarray, x_col: np.ndarray, grades: np.ndarray, n_words: int, n_grades: int,
                steps: int = 300, l1: float = 2e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered cuts that fit the grades; x is given by the places
    of its ones.  Proximal gradient steps with an L1 penalty and momentum."""
    n = len(grades)
    above = grades[:, None] > np.arange(n_grades)[None, :]
    share = np.clip(above.mean(0), 0.5 / n, 1 - 0.5 / n)
    balance = np.where(grades > 0, 0.5 / max(share[0], 1e-9), 0.5 / (1 - share[0]))
    cuts, w = np.log((1 - share) / share) * 0 + np.arange(n_grades) * 1.0 + 1.0, np.zeros(n_words)
    vw, vc = np.zeros(n_words), np.zeros(n_grades)
    for step in range(steps):
        score = np.bincount(x_row, w[x_col], n)
        miss = (1 / (1 + np.exp(np.clip(cuts - score[:, None], -50, 50))) - above) * balance[:, None]
        gw = np.bincount(x_col, miss.sum(1)[x_row], n_words) / n
        vw, vc = 0.9 * vw - 2.0 * gw, 0.9 * vc + 0.5 * miss.mean(0)
        w = w + vw
        w = np.sign(w) * np.maximum(np.abs(w) - 2.0 * l1, 0)
        cuts = np.maximum.accumulate(cuts + vc)
    return w, cuts


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    ctx: RunContext,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_rows: int = 20_000,
    min_docs: int = 5,
    grade_words: tuple[int, ...] = (1, 3, 6),
) -> OrdinalModel:
    """Fit on at most about ``max_rows`` labelled documents.

    Labels say only whether a document is toxic.  Its severity grade is the
    number of steps of ``grade_words`` that its count of words typical for
    toxic documents reaches, and at least 1.  The vocabulary holds the words
    whose share differs tenfold between toxic and other documents.
    Without labelled rows of both kinds the model finds nothing toxic.
    """
    sample = labelled_sample(docs, labels, label_col, id_col, max_rows)
    terms = F.array_distinct(F.split(F.lower(whole_text(text_col)), r"[\x00-/:-`{-\x7F]+"))
    sample = ctx.materialize(sample.select(F.monotonically_increasing_id().alias("row"), "label", terms.alias("terms")), "labelled")
    sizes = dict(sample.groupBy("label").count().collect())
    toxic, other = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not other:
        return OrdinalModel({}, (50.0,) * len(grade_words))
    pairs = sample.select("row", "label", F.explode("terms").alias("term"))
    counts = pairs.groupBy("term").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("k"))
    odds = F.log2(((F.col("k") + 0.5) / toxic) / ((F.col("n") - F.col("k") + 0.5) / other))
    # Each word is in min_docs rows of the bounded sample at least, which bounds the vocabulary.
    chosen = counts.filter((F.col("n") >= min_docs) & (F.abs(odds) > 3.3) & (F.col("term") != "")).select("term", odds.alias("odds"))
    vocabulary = chosen.toPandas().sort_values("term", ignore_index=True)
    index = ctx.spark.createDataFrame(vocabulary.reset_index(names="col"), "col int, term string, odds double")
    ones = pairs.join(F.broadcast(index), "term").select("row", "col").toPandas()
    rows = sample.select("row", "label").toPandas().sort_values("row", ignore_index=True)
    x_row, x_col = np.searchsorted(rows["row"], ones["row"]), ones["col"].to_numpy()
    typical = np.bincount(x_row, vocabulary["odds"].to_numpy()[x_col] > 0, len(rows))
    steps = (typical[:, None] >= np.array(grade_words)).sum(1)
    grades = np.where(rows["label"] > 0, np.maximum(1, steps), 0)
    w, cuts = fit_ordinal(x_row, x_col, grades, len(vocabulary), len(grade_words))
    return OrdinalModel({t.encode(): float(v) for t, v in zip(vocabulary["term"], w) if v}, tuple(cuts.tolist()))


def score_toxicity(docs: DataFrame, model: OrdinalModel, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """All rows with ``severity`` (expected grade), ``p_toxic``, the likeliest
    ``grade`` and ``toxic`` (p_toxic of at least ``threshold``).

    Null and empty texts have no words and so the model's lowest severity.
    Columns named like the results are replaced; the others pass through.
    """
    @F.pandas_udf("severity double, p_toxic double, grade int")
    def scores(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            reach = np.array([model.reach(t) for t in batch]).reshape(len(batch), len(model.cuts))
            chance = -np.diff(np.column_stack([np.ones(len(batch)), reach, np.zeros(len(batch))]), axis=1)
            yield pd.DataFrame({"severity": reach.sum(1), "p_toxic": reach[:, 0], "grade": chance.argmax(1)})

    kept = without(docs, *RESULT, "_scores")
    scored = kept.withColumn("_scores", scores(whole_text(text_col)))
    return scored.select(*kept.columns, "_scores.*").withColumn("toxic", F.col("p_toxic") >= threshold)
