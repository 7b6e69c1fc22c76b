"""Language identification with a linear softmax classifier over averaged embeddings of hashed subwords.

The fastText-style model (Joulin et al., 2017) is trained by stochastic gradient descent on a bounded sample stratified
by language. Part of the sample is held out to calibrate probabilities by temperature scaling, and to find the lowest
confidence threshold that meets the target precision.

Texts are never truncated, and predictions depend only on the text. Each input row produces one output row, including
duplicate rows and null ids. A text that is null or has no letters is labelled `und` with score 0, as is every text if
there was no usable training data. Ties between languages are broken alphabetically.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.llm import tokens
from ratecast.llm.corpus import column_ddl, stored
from ratecast.operators.joins import lookup_join

UNDETERMINED = "und"

_SUBWORD_LENGTHS = (2, 3, 4)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Non-letter ASCII bytes are mapped to spaces, so they act as word separators.
_CASE_FOLD_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in range(256)
).lower()
_CALIBRATION_STRIDE = 5

_SubwordBag = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageSettings:
    """Sampling limits and training hyperparameters.

    The sample is capped at `max_labelled` texts in total and roughly `per_language` texts per language.
    """

    max_labelled: int = 6000
    per_language: int = 1000
    bucket_bits: int = 15
    dimensions: int = 16
    steps: int = 12_000
    rate: float = 0.5
    precision: float = 0.99
    seed: int = 42


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: one embedding per hash bucket, temperature-scaled softmax weights and a confidence threshold."""

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    threshold: float

    def predict(self, docs: DataFrame) -> DataFrame:
        """Predict the most likely language of each document.

        Returns `doc_id, lang_pred, score, accepted`, where `score` is the predicted language's probability and
        `accepted` is true if it meets the threshold.
        """
        texts = docs.select(
            "doc_id",
            F.when(_has_letter() & F.lit(bool(self.languages)), F.col("text")).alias(
                "text"
            ),
        )
        schema = f"{column_ddl(texts, 'doc_id')}, lang_pred string, score double"
        return texts.mapInArrow(self._predict_batches, schema).withColumn(
            "accepted", F.col("score") >= self.threshold
        )

    def _predict_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        bucket_bits = len(self.embeddings).bit_length() - 1
        for chunk in tokens.chunks(batches):
            predictions = np.full(len(chunk), UNDETERMINED, object)
            scores = np.zeros(len(chunk))
            texts = chunk["text"].drop_null().cast(pa.large_binary()).to_pylist()
            if texts:
                probabilities = _softmax(
                    _embed(
                        [_build_subword_bag(text, bucket_bits) for text in texts],
                        self.embeddings,
                    )
                    @ self.weights
                )
                has_text = chunk["text"].is_valid().to_numpy(zero_copy_only=False)
                predictions[has_text] = np.array(self.languages, object)[
                    probabilities.argmax(axis=1)
                ]
                scores[has_text] = probabilities.max(axis=1)
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "lang_pred": predictions, "score": scores}
            )


def fit_language_model(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train a model on `text` and `lang`, ignoring duplicates and rows with a null language or no letters."""
    sample = (
        _sample_training_data(docs, settings)
        .toArrow()
        .sort_by([("lang", "ascending"), ("lot", "ascending")])
    )
    languages, labels = np.unique(
        np.array(sample["lang"].to_pylist(), object), return_inverse=True
    )
    bags = list(zip(sample["buckets"].to_numpy(), sample["shares"].to_numpy()))
    # Stratify the holdout split by language so that even the rarest language keeps some training data.
    rank_in_language = np.arange(1, len(labels) + 1) - np.searchsorted(labels, labels)
    is_holdout = rank_in_language % _CALIBRATION_STRIDE == 0
    embeddings, weights = _train_sgd(
        bags, labels, np.flatnonzero(~is_holdout), len(languages), settings
    )
    threshold = 0.5
    if is_holdout.any():
        logits = (
            _embed([bags[row] for row in np.flatnonzero(is_holdout)], embeddings)
            @ weights
        )
        temperature = _fit_temperature(logits, labels[is_holdout])
        weights = weights / temperature
        probabilities = _softmax(logits / temperature)
        threshold = max(
            threshold,
            _find_precision_threshold(
                probabilities, labels[is_holdout], settings.precision
            ),
        )
    return LanguageModel(languages.tolist(), embeddings, weights, threshold)


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _sample_training_data(docs: DataFrame, settings: LanguageSettings) -> DataFrame:
    """Return a stratified sample as `lang, lot, buckets, shares`, where `lot` is a seeded hash of the text."""
    labelled_docs = docs.where(F.col("lang").isNotNull() & _has_letter())
    texts = labelled_docs.select(
        "lang", F.xxhash64("text", F.lit(settings.seed)).alias("lot"), "text"
    )
    text_hashes = stored(texts.select("lang", "lot").distinct(), "language-lots")
    # Hashes are uniformly distributed, so scaling one approximates its rank within its language without a sort.
    approx_rank = (F.col("lot") / 2.0**64 + 0.5) * F.col("count")
    candidates = lookup_join(
        text_hashes, text_hashes.groupBy("lang").count(), ["lang"]
    ).where(approx_rank <= settings.per_language)
    sample_keys = candidates.orderBy(approx_rank, "lang").limit(settings.max_labelled)
    sampled = texts.join(
        F.broadcast(sample_keys), ["lang", "lot"], "left_semi"
    ).dropDuplicates(["lang", "lot"])

    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in tokens.chunks(batches):
            buckets, frequencies = zip(
                *(
                    _build_subword_bag(text.encode(), settings.bucket_bits)
                    for text in chunk["text"].to_pylist()
                )
            )
            yield pa.record_batch(
                {
                    "lang": chunk["lang"],
                    "lot": chunk["lot"],
                    "buckets": buckets,
                    "shares": frequencies,
                }
            )

    return sampled.mapInArrow(
        extract_features,
        "lang string, lot long, buckets array<int>, shares array<float>",
    )


def _build_subword_bag(text: bytes, bucket_bits: int) -> _SubwordBag:
    """Return the hash buckets of a text's subwords, including word boundaries, and their relative frequencies."""
    padded = b" " + b" ".join(text.translate(_CASE_FOLD_TABLE).split()) + b"    "
    four_grams = np.ndarray((len(padded) - 4,), "<u4", padded, strides=(1,)).copy()
    subwords = np.concatenate(
        [four_grams & np.uint32((1 << 8 * size) - 1) for size in _SUBWORD_LENGTHS]
    )
    buckets = np.sort(
        ((subwords * _HASH_MULTIPLIER) >> np.uint32(32 - bucket_bits)).astype(np.int32)
    )
    run_starts = np.flatnonzero(tokens.run_start_mask(buckets))
    return buckets[run_starts], (
        np.diff(run_starts, append=len(buckets)) / len(buckets)
    ).astype(np.float32)


def _embed(bags: list[_SubwordBag], embeddings: np.ndarray) -> np.ndarray:
    return np.array(
        [
            frequencies @ embeddings.take(buckets, axis=0)
            for buckets, frequencies in bags
        ],
        np.float64,
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _train_sgd(
    bags: list[_SubwordBag],
    labels: np.ndarray,
    train_idx: np.ndarray,
    n_classes: int,
    settings: LanguageSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Train embeddings and softmax weights with one text per step and a learning rate that decays linearly to zero.

    Each step samples a random number of subwords from its text, so that the model also handles short texts.
    """
    rng = np.random.default_rng(settings.seed)
    embeddings = np.zeros((1 << settings.bucket_bits, settings.dimensions), np.float32)
    weights = rng.normal(0, 1, (settings.dimensions, n_classes))
    for step, row in enumerate(
        np.resize(rng.permutation(train_idx), settings.steps if len(train_idx) else 0)
    ):
        buckets, frequencies = bags[row]
        sample_size = 16 << rng.integers(6)
        sampled_idx, counts = np.unique(
            np.searchsorted(np.cumsum(frequencies)[:-1], rng.random(sample_size)),
            return_counts=True,
        )
        buckets = buckets[sampled_idx]
        frequencies = counts / sample_size
        hidden = frequencies @ embeddings[buckets]
        error = (np.arange(n_classes) == labels[row]) - _softmax(hidden @ weights)
        learning_rate = settings.rate * (1 - step / settings.steps)
        embeddings[buckets] += np.outer(frequencies, learning_rate * weights @ error)
        weights += np.outer(hidden, learning_rate * error)
    return embeddings, weights


def _fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search for the temperature that minimises log loss.

    Platt's label smoothing keeps the optimum from collapsing to zero when every prediction is correct.
    """
    n_samples, n_classes = logits.shape
    targets = np.where(
        np.eye(n_classes)[labels], n_samples + 1, 1 / max(n_classes - 1, 1)
    ) / (n_samples + 2)
    candidates = np.geomspace(1 / 8, 8, 49)
    losses = [
        -(targets * np.log(_softmax(logits / temperature) + 1e-300)).sum()
        for temperature in candidates
    ]
    return float(candidates[np.argmin(losses)])


def _find_precision_threshold(
    probabilities: np.ndarray, labels: np.ndarray, target_precision: float
) -> float:
    """Return the lowest score threshold that meets `target_precision`.

    Returns 0 if the target is met without filtering, and 1 if no threshold meets it.
    """
    scores = probabilities.max(axis=1)
    order = np.argsort(-scores)
    is_correct = probabilities.argmax(axis=1) == labels
    meets_target = np.cumsum(is_correct[order]) >= target_precision * np.arange(
        1, len(order) + 1
    )
    return (
        0.0 if meets_target[-1] else float(scores[order][meets_target].min(initial=1.0))
    )
