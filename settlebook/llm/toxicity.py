"""Toxicity scoring based on the log-likelihood ratio of a toxic and a non-toxic language model.

Both are Kneser-Ney models from `kneser_ney`. They are byte-level, so they need no vocabulary
and recognise an unseen inflection by its stem. The per-byte log-likelihood ratio is calibrated
to a probability with Platt scaling, fitted on out-of-fold scores so that no text is scored by
a model trained on it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    exp,
    expr,
    octet_length,
    pmod,
    row_number,
    signum,
    sqrt,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from settlebook.llm import arrays, kneser_ney
from settlebook.llm.frames import stored, select_texts, text_or_empty
from settlebook.llm.near_dedup import min_max_signatures
from settlebook.sources.storage import working_tables

_BATCH_BYTES = 2 << 20
# Pseudo-count added to each text's length, shrinking unreliable short-text evidence toward zero.
_PRIOR_BYTES = 100
_COPY_HASHES = 4
_LIKELIHOOD_COLUMNS = ["ordinary_log_likelihood", "toxic_log_likelihood"]


@dataclass(frozen=True)
class ToxicityModel:
    """The two broadcast language models and their Platt scaling coefficients."""

    languages: Broadcast
    intercept: float
    slope: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, both per-byte log-likelihoods and a `score` from 0 to 1 for each row.

        Scoring uses only the text and needs no shuffle. Null or empty text gives no evidence for
        either class. Null IDs and duplicate rows pass through, and other columns are ignored.
        """
        return self._scored(select_texts(docs))

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows of `docs` that score below `threshold`, preserving all columns."""
        # Replace the text in the struct with a not-null flag so the text is serialized only once.
        metadata = struct("*").withField("text", col("text").isNotNull()).alias("doc")
        scored = self._scored(
            docs.select(metadata, text_or_empty().alias("text")), keep_text=True
        )
        doc = col("doc").withField("text", when(col("doc.text"), col("text")))
        return (
            scored.filter(col("score") < threshold)
            .select(doc.alias("doc"))
            .select("doc.*")
        )

    def _scored(self, df: DataFrame, keep_text: bool = False) -> DataFrame:
        logit = self.intercept + self.slope * col("evidence")
        df = _with_evidence(df, self.languages, keep_text)
        return df.withColumn("score", 1 / (1 + exp(-logit))).drop("evidence")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 10_000,
    bytes_per_class: int = 32 << 20,
) -> ToxicityModel:
    """Train a toxicity model on the `docs` whose `toxic` value in `labels` is 0 or 1.

    Whole texts are sampled deterministically from each class, up to `rows_per_class` and
    `bytes_per_class`, which also bound the model size. Null labels and IDs are ignored,
    conflicting labels resolve to toxic, and texts are deduplicated. If a class has no text,
    every score is 0, so that nothing is rejected without evidence.
    """
    valid_labels = labels.filter("doc_id is not null and int(toxic) in (0, 1)")
    valid_labels = valid_labels.groupBy(col("doc_id").cast("long").alias("doc_id"))
    with working_tables():
        valid_labels = stored(
            valid_labels.agg(expr("max(int(toxic)) as label")), "labels"
        )
        sample = _training_sample(docs, valid_labels, rows_per_class, bytes_per_class)
        return _fit(sample, dict(valid_labels.groupBy("label").count().collect()))


def _fit(sample: DataFrame, class_sizes: dict[int, int]) -> ToxicityModel:
    ngrams, counts, doc_freqs = _ngram_counts(sample)

    def fit_and_broadcast(*folds: int) -> Broadcast:
        sums = (sum(measure[fold] for fold in folds) for measure in (counts, doc_freqs))
        return sample.sparkSession.sparkContext.broadcast(kneser_ney.fit(ngrams, *sums))

    out_of_fold_scores = []
    for fold in (0, 1):
        other_fold_models = fit_and_broadcast(1 - fold)
        held_out = _with_evidence(sample.filter(f"fold = {fold}"), other_fold_models)
        out_of_fold_scores += held_out.select("evidence", "label").collect()
        other_fold_models.destroy()
    return ToxicityModel(
        fit_and_broadcast(0, 1),
        *_fit_platt_scaling(sorted(out_of_fold_scores), class_sizes),
    )


def _training_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Return the `text`, `label` and `fold` of a deduplicated sample of each class."""
    non_toxic, toxic = (
        labels.filter(f"label = {label}").orderBy(xxhash64("doc_id")).limit(max_rows)
        for label in (0, 1)
    )
    sampled_labels = stored(non_toxic.union(toxic), "drawn")
    sample = (
        select_texts(docs)
        .join(broadcast(sampled_labels), "doc_id")
        .filter("text <> ''")
    )
    sample = (
        sample.select("label", "text")
        .distinct()
        .withColumn("key", xxhash64("label", "text"))
    )
    sample = stored(sample, "sample")

    # Drop near-duplicates, which would overrepresent one text's words in its class.
    selected = sample.mapInArrow(
        _compute_fingerprints, "label int, key long, bytes int, hashes array<int>"
    )
    for hash_index in range(_COPY_HASHES):
        hash_window = Window.partitionBy("label", col("hashes")[hash_index]).orderBy(
            "key"
        )
        selected = selected.withColumn("copy", row_number().over(hash_window)).filter(
            "copy = 1"
        )
    cumulative_bytes = F.sum("bytes").over(Window.partitionBy("label").orderBy("key"))
    selected = selected.withColumn("so_far", cumulative_bytes).filter(
        f"so_far <= {max_bytes}"
    )
    sample = sample.join(broadcast(stored(selected.select("key"), "chosen")), "key")
    return sample.select("text", "label", pmod("key", 2).alias("fold"))


def _ngram_counts(sample: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted n-grams, plus counts and document frequencies indexed [fold, n-gram, class]."""
    partial_counts = sample.mapInArrow(
        _count_ngrams, "gram long, count long, documents long, cell int"
    )
    sums = (
        expr(f"int(sum(if(cell = {cell}, {measure}, 0))) as {measure}_{cell}")
        for measure in ("count", "documents")
        for cell in range(4)
    )
    ngrams, *columns = partial_counts.groupBy("gram").agg(*sums).toArrow().columns
    order = np.argsort(ngrams.to_numpy())
    table = np.stack([column.to_numpy()[order] for column in columns])
    return ngrams.to_numpy()[order], *table.reshape(2, 2, 2, len(order)).swapaxes(2, 3)


def _with_evidence(
    df: DataFrame, languages: Broadcast, keep_text: bool = False
) -> DataFrame:
    """Add both log-likelihoods and `evidence`, the signed square root of their shrunk difference."""
    df = df.withColumn("bytes", octet_length("text"))
    dropped = [] if keep_text else ["text"]
    schema = StructType(list(df.drop(*dropped).schema))
    for name in _LIKELIHOOD_COLUMNS:
        schema.add(name, "double")
    log_ratio = col(_LIKELIHOOD_COLUMNS[1]) - col(_LIKELIHOOD_COLUMNS[0])
    log_ratio *= col("bytes") / (col("bytes") + _PRIOR_BYTES)
    evidence = signum(log_ratio) * sqrt(F.abs(log_ratio))
    scored = df.mapInArrow(partial(_score, languages, dropped), schema)
    return scored.withColumn("evidence", evidence).drop("bytes")


def _fit_platt_scaling(
    scored: list[tuple[float, int]], class_sizes: dict[int, int]
) -> tuple[float, float]:
    """Fit the Platt intercept and slope by Newton's method, reweighting to the true `class_sizes`."""
    if len({label for _, label in scored}) < 2:
        return float("-inf"), 0.0
    evidence, labels = map(np.array, zip(*scored))
    sample_sizes = np.bincount(labels)
    weights = (
        np.array([class_sizes[0], class_sizes[1]])
        / (class_sizes[0] + class_sizes[1])
        / sample_sizes
    )[labels]
    targets = np.where(
        labels, (sample_sizes[1] + 1) / (sample_sizes[1] + 2), 1 / (sample_sizes[0] + 2)
    )
    features = np.stack([np.ones(len(labels)), evidence], axis=1)
    coefs = np.zeros(2)
    for _ in range(100):
        fitted = (1 + np.tanh(features @ coefs / 2)) / 2
        hessian = features.T * (
            weights * fitted * (1 - fitted)
        ) @ features + 1e-9 * np.eye(2)
        coefs += (
            np.linalg.solve(hessian, features.T @ (weights * (targets - fitted))) / 2
        )
    if coefs[1] <= 0:
        return float(np.log(class_sizes[1] / class_sizes[0])), 0.0
    return float(coefs[0]), float(coefs[1])


def _compute_fingerprints(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.bounded_batches(batches, _BATCH_BYTES):
        shingles = arrays.shingle_hashes(
            *arrays.word_hashes(batch["text"], arrays.WHITE_SPACE), 5
        )
        hashes = min_max_signatures(*shingles, _COPY_HASHES).ravel().view(np.int32)
        lengths = np.diff(arrays.flatten_bytes(batch["text"])[1])
        offsets = np.arange(len(batch) + 1) * _COPY_HASHES
        yield (
            batch.select(["label", "key"])
            .append_column("bytes", pa.array(lengths, pa.int32()))
            .append_column("hashes", arrays.list_array(hashes, offsets))
        )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield n-gram counts and document frequencies per batch and `cell` (2 * fold + label)."""
    for batch in arrays.bounded_batches(batches, 2 * _BATCH_BYTES):
        cells = 2 * batch["fold"].to_numpy() + batch["label"].to_numpy()
        for cell in range(4):
            for columns in kneser_ney.count(batch["text"].filter(cells == cell)):
                cell_column = np.full(len(columns[0]), cell, np.int32)
                yield pa.record_batch(
                    [*columns, cell_column], ["gram", "count", "documents", "cell"]
                )


def _score(
    languages: Broadcast, dropped: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.bounded_batches(batches, _BATCH_BYTES):
        log_likelihoods = kneser_ney.mean_log_likelihoods(
            languages.value, batch["text"]
        )
        batch = batch.drop_columns(dropped)
        for name, values in zip(_LIKELIHOOD_COLUMNS, log_likelihoods.T):
            batch = batch.append_column(name, pa.array(values))
        yield batch
