"""Toxicity classifier that runs a bidirectional GRU with attention over overlapping windows of a text.

Each word has two inputs: the whole word, and its prefixes and suffixes, which generalize to unseen word forms. Each
input consists of a learned embedding and count-based toxicity log-odds. Window logits are pooled with log-sum-exp,
so a toxic passage counts anywhere in the text and training needs only document-level labels.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    lit,
    octet_length,
    xxhash64,
)

from crashcast.llm.batches import (
    limit_arrow_batch_size,
    counts_to_offsets,
    concat_ranges,
    run_bounds,
    slice_text_batches,
)
from crashcast.llm.corpus import (
    checkpoint_and_clean_shuffle,
    texts,
    text_or_empty,
    with_labels,
)
from crashcast.llm.recurrent import ForwardPass, Weights, initial_weights, sigmoid
from crashcast.llm.words import (
    GOLDEN,
    LOW_BYTE_MASKS,
    Words,
    eight_byte_views,
    letters_and_digits,
    mix64,
)
from crashcast.workspace import create_local_dataframe, ensure_min_partitions

WINDOW_WORDS = 32
WINDOW_STRIDE = 24
PREFIX_BYTES = (3, 4, 5, 6, 7, 8)
SUFFIX_BYTES = (4, 6)
SLOT_BITS = 20
EMBEDDING_WIDTH = 3
N_UNITS = 8
WINDOWS_PER_BATCH = 512
COUNT_BATCH_BYTES = 1 << 19
# Shrink log-odds by this many standard errors, so that rare features do not score as toxic by chance.
STANDARD_ERRORS = 3.0


@dataclass(frozen=True)
class Training:
    """Training hyperparameters. ``sample_texts`` and ``sample_bytes`` cap the sample size per class."""

    sample_texts: int = 6000
    sample_bytes: int = 12 << 20
    steps: int = 240
    texts_per_class: int = 8
    learning_rate: float = 0.02
    embedding_rate: float = 0.2
    dropout: float = 0.3
    seed: int = 0


class _Windows:
    """Sliding windows over a batch of texts. Each text has at least one window, and its last window is padded."""

    def __init__(self, values: pa.Array):
        words = Words(values, lower=True, in_word=letters_and_digits)
        self.numbers, vocab = words.numbered()
        self.owners, self.slots = words.owners(), self._slots(vocab)
        self.counts = (
            np.maximum(-(-(words.counts - WINDOW_WORDS) // WINDOW_STRIDE), 0) + 1
        )
        text_indices = np.repeat(np.arange(len(values)), self.counts)
        starts = (
            words.offsets[text_indices]
            + concat_ranges(np.zeros_like(self.counts), self.counts) * WINDOW_STRIDE
        )
        positions = starts + np.arange(WINDOW_WORDS)[:, None]
        self.words = np.append(self.numbers, len(vocab))[
            np.where(positions < words.offsets[text_indices + 1], positions, -1)
        ]

    @staticmethod
    def _slots(vocab: pa.Array) -> np.ndarray:
        """Hash each word, its prefixes and its suffixes to lookup table indices, as ``slots[feature, word]``."""
        words = Words(vocab)
        views = eight_byte_views(words.data)
        lengths = words.ends - words.starts
        prefix_len, suffix_len = (
            np.minimum.outer(sizes, lengths) for sizes in (PREFIX_BYTES, SUFFIX_BYTES)
        )
        prefixes = views[words.starts] & LOW_BYTE_MASKS[prefix_len]
        suffixes = views[words.ends - suffix_len] & LOW_BYTE_MASKS[suffix_len]
        features = np.vstack([words.hashes(), prefixes, suffixes])
        salts = np.arange(len(features), dtype=np.uint64)[:, None] * np.uint64(GOLDEN)
        return (mix64(features + salts) >> (64 - SLOT_BITS)).view(np.int64)

    def inputs(self, embeddings: np.ndarray, log_odds: np.ndarray) -> np.ndarray:
        """Build ``inputs[input, word]``, given the log-odds of each ``slots`` entry. The last column is the padding token."""
        vectors = embeddings.take(self.slots, 0)
        inputs = np.vstack(
            [vectors[0].T, vectors[1:].mean(0).T, log_odds[0], log_odds[1:].max(0)],
            dtype=np.float32,
        )
        return np.pad(inputs, [(0, 0), (0, 1)])

    def steps(self) -> list[slice]:
        """Return slices that split the windows into batches to bound the network's memory usage."""
        return [
            slice(start, start + WINDOWS_PER_BATCH)
            for start in range(0, self.words.shape[1], WINDOWS_PER_BATCH)
        ]

    def read(self, weights: Weights, inputs: np.ndarray, batch: slice) -> ForwardPass:
        """Run the forward pass on a batch of windows."""
        return ForwardPass(weights, inputs.take(self.words[:, batch], 1).swapaxes(0, 1))

    def pool(self, logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-sum-exp of each text's window logits and each window's softmax weight."""
        starts = counts_to_offsets(self.counts)[:-1]
        max_logits = np.maximum.reduceat(logits, starts)
        weights = np.exp(logits - np.repeat(max_logits, self.counts))
        totals = np.add.reduceat(weights, starts)
        return max_logits + np.log(totals), weights / np.repeat(totals, self.counts)


def _document_frequencies(values: pa.Array) -> np.ndarray:
    """Count the texts in which each hash slot occurs."""
    counts = np.zeros(1 << SLOT_BITS, np.float32)
    for batch in slice_text_batches(
        [pa.record_batch({"text": values})], COUNT_BATCH_BYTES
    ):
        windows = _Windows(batch["text"])
        slot_text_keys = np.sort(
            (windows.slots[:, windows.numbers] * len(batch) + windows.owners).ravel()
        )
        counts += np.bincount(
            slot_text_keys[run_bounds(slot_text_keys)[:-1]] // len(batch),
            minlength=len(counts),
        )
    return counts


def _log_odds(
    clean_counts: np.ndarray, toxic_counts: np.ndarray, odds: float
) -> np.ndarray:
    """Return each feature's smoothed log-odds above the baseline toxic-to-clean ``odds``, scaled to roughly 0 to 3."""
    return (
        np.maximum(
            np.log((toxic_counts + 1) / (odds * (clean_counts + 1)))
            - STANDARD_ERRORS / np.sqrt(toxic_counts + 1),
            0,
        )
        / 2
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Fixed-size model holding the network weights, per-slot lookup tables and the prior logit of the toxic class."""

    weights: Weights
    embeddings: np.ndarray
    log_odds: np.ndarray
    prior: float

    def probabilities(self, values: pa.Array) -> np.ndarray:
        """Predict the probability that each text is toxic."""
        windows = _Windows(values)
        inputs = windows.inputs(self.embeddings, self.log_odds[windows.slots])
        logits = np.concatenate(
            [
                windows.read(self.weights, inputs, batch).logits
                for batch in windows.steps()
            ]
        )
        scale, bias = self.weights["output"]
        return np.exp(
            -np.logaddexp(
                0, -(scale * windows.pool(logits.astype(float))[0] + bias + self.prior)
            )
        )

    def score(self, spark: SparkSession) -> Column:
        """Return a column with the toxicity probability of each row's full ``text``."""
        limit_arrow_batch_size(spark)
        broadcast_model = spark.sparkContext.broadcast(vars(self))

        def predict(text: pa.Array) -> pa.Array:
            model = ToxicityModel(**broadcast_model.value)
            batches = slice_text_batches([pa.record_batch({"text": text})])
            return pa.array(
                np.concatenate(
                    [model.probabilities(batch["text"]) for batch in batches]
                )
            )

        return arrow_udf(predict, "double")(text_or_empty())


def train(
    clean_texts: pa.Array, toxic_texts: pa.Array, prior: float, settings: Training
) -> ToxicityModel:
    """Train with Adam on class-balanced batches. If either class is empty, the model always predicts the ``prior``."""
    rng = np.random.default_rng(settings.seed)
    weights = initial_weights(2 * EMBEDDING_WIDTH + 2, N_UNITS, rng) | {
        "output": np.zeros(2, np.float32)
    }
    embeddings = np.zeros((1 << SLOT_BITS, EMBEDDING_WIDTH), np.float32)
    counts = np.stack(
        [_document_frequencies(clean_texts), _document_frequencies(toxic_texts)]
    )
    odds = float((counts[1].sum() + 1) / (counts[0].sum() + 1))
    model = ToxicityModel(weights, embeddings, _log_odds(*counts, odds), prior)
    if not len(clean_texts) or not len(toxic_texts):
        return model

    def backpropagate(values: pa.Array, label: int) -> Weights:
        """Update the embeddings in place for a single-class batch and return the gradients of the other weights."""
        windows = _Windows(values)
        # Simulate unseen text: replace dropped features with random slots and use leave-one-out counts.
        keep_mask = rng.random(windows.slots.shape) >= settings.dropout
        windows.slots = np.where(
            keep_mask,
            windows.slots,
            rng.integers(len(embeddings), size=keep_mask.shape),
        )
        leave_one_out_counts = counts[:, windows.slots]
        leave_one_out_counts[label] -= keep_mask
        inputs = windows.inputs(embeddings, _log_odds(*leave_one_out_counts, odds))
        logits = [
            (last_pass := windows.read(weights, inputs, batch)).logits
            for batch in windows.steps()
        ]
        pooled, window_weights = windows.pool(np.concatenate(logits))
        errors = (
            sigmoid(weights["output"][0] * pooled + weights["output"][1]) - label
        ) / (2 * len(values))
        logit_grads = (
            np.repeat(errors, windows.counts) * window_weights * weights["output"][0]
        )

        total_grads, word_grads = {
            "output": np.array([errors @ pooled, errors.sum()])
        }, np.zeros_like(inputs)
        for batch in reversed(windows.steps()):
            weight_grads, input_grads = (
                last_pass or windows.read(weights, inputs, batch)
            ).gradients(logit_grads[batch])
            total_grads |= {
                name: total_grads.get(name, 0) + grad
                for name, grad in weight_grads.items()
            }
            for dim in range(2 * EMBEDDING_WIDTH):
                np.add.at(
                    word_grads[dim],
                    windows.words[:, batch].ravel(),
                    input_grads[:, dim].ravel(),
                )
            last_pass = None
        word_updates, affix_updates = settings.embedding_rate * word_grads[
            :-2, :-1
        ].reshape(2, EMBEDDING_WIDTH, -1)
        for feature, slots in enumerate(windows.slots):
            for column, updates in zip(
                embeddings.T,
                affix_updates / (len(windows.slots) - 1) if feature else word_updates,
            ):
                np.subtract.at(column, slots, updates)
        return total_grads

    weights["output"][:] = 1, -3
    exp_avg, exp_avg_sq = (dict.fromkeys(weights, 0.0) for _ in range(2))
    for step in range(1, settings.steps + 1):
        class_grads = [
            backpropagate(
                values.take(rng.integers(len(values), size=settings.texts_per_class)),
                label,
            )
            for label, values in enumerate((clean_texts, toxic_texts))
        ]
        learning_rate = settings.learning_rate * min(
            1, 2 - 2 * step / (settings.steps + 1)
        )
        for name, values in weights.items():
            grad = class_grads[0][name] + class_grads[1][name]
            exp_avg[name], exp_avg_sq[name] = (
                0.9 * exp_avg[name] + 0.1 * grad,
                0.99 * exp_avg_sq[name] + 0.01 * grad**2,
            )
            values -= (
                learning_rate
                * exp_avg[name]
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq[name] / (1 - 0.99**step)) + 1e-8)
            )
    return model


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: Training = Training()
) -> ToxicityModel:
    """Fit on a bounded, hash-based sample of the distinct, untruncated texts that have a ``label``; see ``with_labels``.

    The class prior is estimated from all labelled rows.
    """
    hashed_df = texts(docs).withColumn("draw", xxhash64("text", lit(settings.seed)))
    labelled_df = with_labels(
        hashed_df.select("doc_id", "draw", octet_length("text").alias("bytes")), labels
    )
    labelled_df = checkpoint_and_clean_shuffle(
        labelled_df.groupBy("draw", "bytes").agg(
            F.max("label").alias("label"), count("*").alias("rows")
        )
    )
    class_counts = {0: 0, 1: 0} | dict(
        labelled_df.groupBy("label").sum("rows").collect()
    )

    sample_keys = []
    for label in class_counts:
        remaining_bytes = settings.sample_bytes
        for row in (
            labelled_df.filter(col("label") == label)
            .orderBy("draw")
            .take(settings.sample_texts)
        ):
            if row["bytes"] <= remaining_bytes:
                sample_keys.append((row["draw"], label))
                remaining_bytes -= row["bytes"]
    sample = hashed_df.join(
        broadcast(
            create_local_dataframe(
                docs.sparkSession, sample_keys, "draw long, label int"
            )
        ),
        "draw",
    )
    sample = sample.select("draw", "label", "text").distinct().toArrow().sort_by("draw")
    clean_texts, toxic_texts = (
        sample["text"].filter(sample["label"].to_numpy() == label).combine_chunks()
        for label in (0, 1)
    )
    return train(
        clean_texts,
        toxic_texts,
        float(np.log((class_counts[1] + 1) / (class_counts[0] + 1))),
        settings,
    )


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its text is toxic.

    Long texts are not truncated. A text that is null or has no words is scored as one window of padding. Null ids and
    duplicate rows are also scored, empty input gives empty output, and other columns are ignored.
    """
    return ensure_min_partitions(texts(docs)).select(
        "doc_id", model.score(docs.sparkSession).alias("score")
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Keep the rows that score below the threshold, leaving all columns unchanged."""
    return ensure_min_partitions(docs).filter(
        model.score(docs.sparkSession) < threshold
    )
