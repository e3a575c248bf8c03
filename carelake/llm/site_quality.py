"""Document quality from text evidence and from the document's site.

A logistic model over surface statistics of the whole text gives every
document a probability of being good.  Grouped sums of these probabilities
describe each host and each path below it.  Empirical Bayes then shrinks a
host's rate towards the global rate and a path's rate towards its host's: the
fewer documents and the less the sites differ, the stronger.  The shift of the
site's log odds against the global ones is added to the document's own.
"""

from __future__ import annotations

import collections
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.context import RunContext
from carelake.llm.text import whole_text
from carelake.llm.toxicity import labelled_sample

RESULT = ("evidence", "host_rate", "path_rate", "quality", "good")
FEATURES = (
    "log_words", "mean_word", "symbols", "marks_at_end", "upper", "digits", "distinct", "top_word", "repeats", "short_lines", "bars",
)


def surface(text: str) -> tuple[float, ...]:
    """Eleven numbers about the form of a text; all 0 for one without words."""
    words = text.split()
    n = len(words)
    if not n:
        return (0.0,) * len(FEATURES)
    size = len(text)
    counts = collections.Counter(words)
    letters = sum(map(len, words))
    plain = sum(map(str.isalnum, words))
    marks = sum(text.count(c) for c in "$%&*#!|{}<>=_~^")
    lines = text.split("\n")
    return (
        float(np.log1p(n)),
        min(letters / n, 30.0),
        marks / size,
        1 - plain / n,
        sum(map(str.isupper, words)) / n,
        sum(map(str.isdigit, words)) / n,
        len(counts) / n ** 0.8,
        counts.most_common(1)[0][1] / n,
        sum(a == b for a, b in zip(words, words[1:])) / n,
        len(set(lines)) / len(lines),
        text.count("|") / n,
    )


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3, steps: int = 50) -> np.ndarray:
    """Weights and a final intercept, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) / len(y) + ridge * w
        curve = (x * (p * (1 - p))[:, None]).T @ x / len(y) + ridge * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w -= step * min(1.0, 5 / max(1e-9, float(np.abs(step).max())))
        if np.abs(step).max() < 1e-6:
            break
    return w


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _strength(rates: DataFrame, n: str, mean: Column, centre: Column) -> float:
    """Number of documents that the prior weighs, by matching moments: the
    spread of the rates that their sampling does not explain is the sites' own."""
    row = rates.agg(
        F.sum(F.col(n) * (mean - centre) ** 2).alias("spread"),
        F.sum("noise").alias("noise"),
        F.sum(n).alias("n"),
        F.avg(centre * (1 - centre)).alias("most"),
    ).first()
    if not row["n"]:
        return 1.0
    own = max(1e-6, (row["spread"] - row["noise"]) / row["n"])
    return float(min(1e4, max(1.0, row["most"] / own - 1)))


def site_quality(
    docs: DataFrame,
    labels: DataFrame,
    ctx: RunContext,
    host_col: str | Column = "source",
    path_col: str | Column = "lang",
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_rows: int = 20_000,
    threshold: float = 0.5,
) -> DataFrame:
    """Per row: its identifier, the text's own ``evidence``, the shrunken
    ``host_rate`` and ``path_rate``, the combined ``quality`` and ``good``.

    The text model is fitted on about ``max_rows`` labelled documents at most;
    site rates come from all documents, each without its own share.  A null
    host or path is a site of its own.  Without labels of both kinds every
    text has the evidence 0.5.  Null texts count as empty; the smallest and
    largest possible probabilities are 0.001 and 0.999.
    """
    def measure(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([list(surface(t)) for t in batch], dtype=object)

    host = F.col(host_col) if isinstance(host_col, str) else host_col
    path = F.col(path_col) if isinstance(path_col, str) else path_col
    measured = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.concat(F.lit("="), host.cast("string")), F.lit("")).alias("host"),
        F.coalesce(F.concat(F.lit("="), path.cast("string")), F.lit("")).alias("path"),
        F.pandas_udf(measure, "array<double>")(whole_text(text_col)).alias("x"),
    )
    measured = ctx.materialize(measured, "surface")

    known = labels.select(F.col(id_col).alias("id"), label_col)
    rows = labelled_sample(measured, known, label_col, "id", max_rows).select("x", F.col("label").alias("y")).toPandas()
    own = F.lit(0.5)
    if rows["y"].nunique() == 2:
        x = np.array(rows["x"].tolist())
        middle, spread = x.mean(0), x.std(0) + 1e-6
        w = fit_logistic((x - middle) / spread, rows["y"].to_numpy())
        total = F.lit(float(w[-1] - (w[:-1] * middle / spread).sum()))
        for k, v in enumerate(w[:-1] / spread):
            total = total + F.col("x")[k] * float(v)
        own = 1 / (1 + F.exp(-total))
    judged = measured.select("id", "host", "path", F.greatest(F.lit(0.001), F.least(F.lit(0.999), own)).alias("p"))

    noise = F.var_pop("p").alias("noise")
    paths = judged.groupBy("host", "path").agg(F.count("p").alias("n"), F.sum("p").alias("good"), noise)
    hosts = judged.groupBy("host").agg(F.count("p").alias("host_n"), F.sum("p").alias("host_good"), noise)
    paths, hosts = ctx.materialize(paths, "paths"), ctx.materialize(hosts, "hosts")
    prior = float(hosts.agg(F.sum("host_good") / F.sum("host_n")).first()[0] or 0.5)
    s_host = _strength(hosts, "host_n", F.col("host_good") / F.col("host_n"), F.lit(prior))
    both = paths.join(hosts.drop("noise"), "host")
    s_path = _strength(both, "n", F.col("good") / F.col("n"), F.col("host_good") / F.col("host_n"))

    host_rate = (F.col("host_good") - F.col("p") + s_host * prior) / (F.col("host_n") - 1 + s_host)
    path_rate = (F.col("good") - F.col("p") + s_path * F.col("host_rate")) / (F.col("n") - 1 + s_path)
    odds = _logit(F.col("evidence")) + _logit(F.col("path_rate")) - _logit(F.lit(prior))
    return (
        judged.join(both.drop("noise"), ["host", "path"])
        .withColumn("host_rate", host_rate)
        .withColumn("path_rate", path_rate)
        .withColumn("evidence", F.col("p"))
        .withColumn("quality", 1 / (1 + F.exp(-odds)))
        .select(F.col("id").alias(id_col), *RESULT[:4], (F.col("quality") >= threshold).alias("good"))
    )
