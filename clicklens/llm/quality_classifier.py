"""Document quality from a text classifier and from the sites that documents come from."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from clicklens.llm.components import save
from clicklens.llm.quality_rules import byte_classes, measures
from clicklens.llm.words import slices, text_bytes
from clicklens.session import job_folder
from clicklens.sources.tables import read_table


def _features(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Shares of 64 classes of characters, length, and what repeats, per text."""
    n = len(starts) - 1
    owner = np.repeat(np.arange(n), np.diff(starts))
    shares = np.bincount(owner * 64 + byte_classes(data), minlength=n * 64).reshape(n, 64)
    words, letters, symbols, lines, repeated = (m.astype(float) for m in measures(data, starts))
    some = np.maximum(words, 1)
    return np.column_stack([
        np.sqrt(shares / np.maximum(np.diff(starts), 1)[:, None]), np.log1p(words),
        letters / some, np.minimum(symbols / some, 2), np.log1p(lines), repeated / some])


@dataclass
class LogisticModel:
    """Log-odds of good quality as a linear function of standardised features."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, good: np.ndarray, ridge: float = 1.0) -> LogisticModel:
        """Newton's method with a ridge penalty. Without examples of both kinds the log-odds
        are 0 everywhere."""
        width = features.shape[1]
        if len(set(good.tolist())) < 2:
            return cls(np.zeros(width), np.ones(width), np.zeros(width + 1))
        centre, scale = features.mean(0), features.std(0) + 1e-6
        x = np.column_stack([np.clip((features - centre) / scale, -8, 8), np.ones(len(features))])
        penalty = np.full(width + 1, ridge)
        penalty[-1] = 1e-6
        weights = np.zeros(width + 1)
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty),
                                   x.T @ (good - p) - penalty * weights)
            weights += step
            if np.abs(step).max() < 1e-6:
                break
        return cls(centre, scale, weights)

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        x = np.clip((features - self.centre) / self.scale, -8, 8)
        return x @ self.weights[:-1] + self.weights[-1]


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
          label: str = "quality", most: int = 20_000) -> LogisticModel:
    """Fit on the labelled documents, or on ``most`` of them drawn by a hash of the key."""
    sample = (labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
              .groupBy(F.col(key).alias("sample_key")).agg(F.max(label).cast("double").alias("good"))
              .orderBy(F.xxhash64("sample_key"), "sample_key").limit(most))
    labelled = (docs.select(F.col(key).alias("sample_key"), F.col(text).alias("sample_text"))
                .join(F.broadcast(sample), "sample_key").select("good", "sample_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, starts in slices(*text_bytes(batch.column(1))):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first),
                     pa.array([row.tobytes() for row in _features(data, starts)], pa.binary())],
                    names=["good", "features"])

    rows = labelled.mapInArrow(run, "good double, features binary").toArrow()
    features = np.frombuffer(b"".join(rows["features"].to_pylist()))
    width = _features(np.zeros(0, np.uint8), np.zeros(2, np.int64)).shape[1]
    return LogisticModel.fit(features.reshape(-1, width), rows["good"].to_numpy())


def text_evidence(docs: DataFrame, model: LogisticModel, columns: list[str], text: str
                  ) -> DataFrame:
    """``columns`` of every document and the ``log_odds`` that its text gives."""
    schema = StructType([*(docs.schema[c] for c in columns), StructField("log_odds", DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, starts in slices(*text_bytes(batch.column(len(columns)))):
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(first, end - first) for c in batch.columns[:-1]),
                     pa.array(model.log_odds(_features(data, starts)))], names=schema.names)

    return docs.select(*columns, F.col(text).alias("classified_text")).mapInArrow(run, schema)


def _strength(sites: DataFrame, good: str, n: str, prior: Column) -> float:
    """How many documents the prior of a site is worth, by the method of moments: the less
    sites differ beyond chance, the more."""
    rate = F.col(good) / F.col(n)
    row = sites.where(F.col(n) > 1).agg(
        F.sum(F.col(n) * F.pow(rate - prior, 2)).alias("spread"),
        F.sum(prior * (1 - prior)).alias("chance"), F.sum(n).alias("docs"),
        F.avg(prior * (1 - prior)).alias("variance")).first()
    if not row["docs"]:
        return 1.0
    between = max((row["spread"] - row["chance"]) / row["docs"], 1e-6)
    return float(min(max(row["variance"] / between - 1, 1.0), 10_000.0))


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def classify(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
             host: str = "source", path: str = "lang", label: str = "quality",
             least: float = 0.5, label_key: str | None = None) -> DataFrame:
    """Probability of good quality for every document, and ``kept`` where it is ``least``.

    A classifier of texts, fitted on the labels, gives each document's own evidence. Its
    mean over a ``host`` estimates how good the host's documents are, shrunk towards the
    mean of all; the mean over a ``path`` of the host is shrunk towards the host. So a site
    with few documents says little. The posterior of the path, without the document itself,
    replaces the overall prior in the document's odds.

    The labels are found by ``label_key``, which is ``key`` unless given; so rows can be told
    apart by a key of their own where ids repeat or are missing.

    Null hosts and paths are groups of their own. Null and empty texts are judged by their
    length, like short ones. Repeated rows come back as often as given, an empty table gives
    no rows, and without labels of both kinds everything is kept.
    """
    folder = job_folder(docs.sparkSession, "quality-classifier")
    model = train(docs, labels, label_key or key, text, label)
    scored = text_evidence(docs, model, [key, host, path], text)
    scored = save(scored.select(F.col(key).alias("key"), F.col(host).alias("host"),
                                F.col(path).alias("path"), "log_odds",
                                (1 / (1 + F.exp(-F.col("log_odds")))).alias("p")), folder, "scored")
    paths = scored.groupBy("host", "path").agg(F.sum("p").alias("path_good"),
                                               F.count("*").alias("path_n"))
    hosts = paths.groupBy(F.col("host").alias("site")).agg(
        F.sum("path_good").alias("host_good"), F.sum("path_n").alias("host_n"))
    sites = save(paths.join(hosts, F.col("host").eqNullSafe(F.col("site")))
                 .select(F.col("host").alias("site"), F.col("path").alias("part"), "path_good",
                         "path_n", "host_good", "host_n"), folder, "sites")
    mean = scored.agg(F.avg("p")).first()[0]
    mean = min(max(0.5 if mean is None else mean, 1e-3), 1 - 1e-3)
    hosts = sites.select("site", "host_good", "host_n").distinct()
    host_strength = _strength(hosts, "host_good", "host_n", F.lit(mean))
    path_strength = _strength(sites, "path_good", "path_n",
                              (F.col("host_good") + mean) / (F.col("host_n") + 1))
    own = F.col("p")
    host_rate = ((F.col("host_good") - own + host_strength * mean)
                 / (F.col("host_n") - 1 + host_strength))
    path_rate = ((F.col("path_good") - own + path_strength * F.col("host_rate"))
                 / (F.col("path_n") - 1 + path_strength))
    odds = F.col("log_odds") + _logit(F.col("path_rate")) - float(np.log(mean / (1 - mean)))
    return (scored.join(sites, F.col("host").eqNullSafe(F.col("site"))
                        & F.col("path").eqNullSafe(F.col("part")))
            .withColumn("host_rate", F.greatest(F.least(host_rate, F.lit(0.999)), F.lit(0.001)))
            .withColumn("path_rate", F.greatest(F.least(path_rate, F.lit(0.999)), F.lit(0.001)))
            .withColumn("quality", 1 / (1 + F.exp(-odds)))
            .select(F.col("key").alias(key), "log_odds", "host_rate", "path_rate", "quality",
                    (F.col("quality") >= least - 1e-9).alias("kept")))


def classified_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones."""
    return classify(read_table(spark, tables_dir, "documents"),
                    read_table(spark, tables_dir, "labels"))
