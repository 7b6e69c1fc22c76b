"""Score texts with a log-bilinear language model trained on the corpus itself.

Each text is tokenised into lower-cased words followed by an end token. Tokens are mapped to symbols (word classes):
the most frequent get a dedicated symbol, the next are bucketed by frequency, and all rare and unknown tokens share
the last symbol. A token's probability is P(symbol | context) from the neural model times P(token | symbol) from
exact counts over all training texts. Rare token counts are discounted to reserve probability mass for a single
unknown token, so the probabilities in any context sum to 1.

Only a bounded number of frequent tokens is sent to the tasks; counts for the rest are looked up with a join.
Training uses every training token: shards are trained in parallel and their parameters averaged, in rounds that
grow eightfold. Sharding depends only on the data, so the model is independent of the cluster, up to rounding.

The output has one row per input row, including duplicate rows and null ids. A null text is treated as empty (just
the end token), and texts are never truncated. If there are no training texts, every token is unknown.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.llm import log_bilinear, tokens
from ratecast.llm.corpus import column_ddl, stored

_END_TOKEN = 0
# Higher than the frequency level of any count; there are eight levels per power of two.
_MAX_FREQUENCY_LEVEL = 8 * 64
_DISCOUNT = 0.75
_ROUND_GROWTH_FACTOR = 8


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters. Up to `frequent_tokens` are held in memory, mapped to `own_symbols`, then `shared_symbols`."""

    frequent_tokens: int = 500_000
    own_symbols: int = 1280
    shared_symbols: int = 255
    dimensions: int = 16
    rate: float = 0.5
    shard_tokens: int = 1_000_000
    seed: int = 42


class _Vocabulary(NamedTuple):
    """The frequent `tokens` with their `counts` and `symbols`, plus summary statistics of the training corpus.

    `counts` and `symbols` have one extra trailing entry that represents all other tokens.
    """

    tokens: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    total: int
    distinct: int
    rare_distinct: int

    def symbol_counts(self) -> np.ndarray:
        return np.bincount(self.symbols, self.counts)

    def frequencies(self) -> np.ndarray:
        smoothed = self.symbol_counts() + 1
        return smoothed / smoothed.sum()


def score_texts(
    docs: DataFrame, is_training: Column, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Train on the rows where `is_training` is true, then score all rows.

    Returns `doc_id, n_tokens, n_known, train_tokens, base_score, score, perplexity`. `score` is the text's log10
    probability under the model, and `base_score` is the same under a unigram baseline with add-one smoothing.
    """
    texts = docs.select(
        "doc_id", F.coalesce(is_training, F.lit(False)).alias("trains"), "text"
    )
    partial_counts = (
        texts.where("trains")
        .select("text")
        .mapInArrow(_count_tokens, "token long, count long")
    )
    counts = stored(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count")),
        "token-counts",
    )
    vocabulary, rare_counts = _split_vocabulary(counts, settings)

    base_schema = f"{column_ddl(texts, 'doc_id')}, trains boolean, n_tokens long, log_counts double, log_shares double"
    encoded = texts.mapInArrow(
        partial(_encode, vocabulary), f"{base_schema}, symbols binary, rare array<long>"
    )
    # Materialise so that the generated row ids are stable and can be used as a join key regardless of `doc_id`.
    encoded = stored(
        encoded.withColumn("row", F.monotonically_increasing_id()), "encoded-texts"
    )

    frequencies = vocabulary.frequencies()
    params = _train(encoded.where("trains"), vocabulary.total, frequencies, settings)
    scorer = log_bilinear.build_scorer(params, frequencies)
    scored = encoded.drop("rare").mapInArrow(
        partial(_score, scorer), f"{base_schema}, row long, log_symbols double"
    )
    joined = scored.join(
        _sum_rare_token_stats(encoded, rare_counts, vocabulary), "row", "left"
    )
    score = F.col("log_symbols") + F.col("log_shares") + F.zeroifnull("rare_log_shares")
    log_counts = F.col("log_counts") + F.zeroifnull("rare_log_counts")
    n_unknown = F.zeroifnull("n_unknown") if vocabulary.total else F.col("n_tokens")
    return joined.select(
        "doc_id",
        "n_tokens",
        (F.col("n_tokens") - n_unknown).alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (
            log_counts
            - F.col("n_tokens") * math.log10(vocabulary.total + vocabulary.distinct + 1)
        ).alias("base_score"),
        score.alias("score"),
        F.pow(10, -score / F.col("n_tokens")).alias("perplexity"),
    )


def _split_vocabulary(
    counts: DataFrame, settings: ModelSettings
) -> tuple[_Vocabulary, DataFrame]:
    """Collect as many whole frequency levels as fit the limit; leave the rest, including all singletons, in Spark."""
    level = F.when(F.col("token") == _END_TOKEN, _MAX_FREQUENCY_LEVEL).otherwise(
        F.floor(8 * F.log2("count"))
    )
    by_level = counts.groupBy(level.alias("level")).agg(
        F.count("*").alias("tokens"), F.sum("count").alias("uses")
    )
    levels = sorted(by_level.collect(), reverse=True)
    cum_sizes = accumulate(row.tokens for row in levels)
    eligible = (
        row.level
        for row, size in zip(levels, cum_sizes)
        if size <= settings.frequent_tokens and row.level > 0
    )
    min_level = min(eligible, default=_MAX_FREQUENCY_LEVEL)
    frequent_table = counts.where(level >= min_level).toArrow()
    hashes = frequent_table["token"].to_numpy()
    token_counts = frequent_table["count"].to_numpy()
    if not levels:
        hashes = np.array([_END_TOKEN])
        token_counts = np.array([0])
    order = np.lexsort([hashes, -token_counts, hashes != _END_TOKEN])

    n_own = min(settings.own_symbols, len(order))
    n_binned = len(order) - n_own
    n_bins = min(settings.shared_symbols, n_binned)
    symbols = np.concatenate(
        [
            np.arange(n_own),
            n_own + np.arange(n_binned) * n_bins // max(n_binned, 1),
            [n_own + n_bins],
        ]
    )
    total = sum(row.uses for row in levels)
    distinct = sum(row.tokens for row in levels)
    all_counts = np.append(token_counts[order], total - token_counts.sum())
    rare_distinct = distinct - len(frequent_table)
    vocabulary = _Vocabulary(
        hashes[order],
        all_counts,
        symbols.astype(np.uint16),
        total,
        distinct,
        rare_distinct,
    )
    return vocabulary, counts.where(level < min_level)


def _sum_rare_token_stats(
    encoded: DataFrame, rare_counts: DataFrame, vocabulary: _Vocabulary
) -> DataFrame:
    """Aggregate, per row, the contributions of tokens that are not in the in-memory vocabulary."""
    rare_total = int(vocabulary.counts[-1])
    unknown_share = (
        _DISCOUNT * vocabulary.rare_distinct / rare_total if rare_total else 1.0
    )
    share = F.coalesce(
        (F.col("count") - _DISCOUNT) / max(rare_total, 1), F.lit(unknown_share)
    )
    with_counts = encoded.select("row", F.explode("rare").alias("token")).join(
        rare_counts, "token", "left"
    )
    return with_counts.groupBy("row").agg(
        F.count_if(F.col("count").isNull()).alias("n_unknown"),
        F.sum(F.log10(F.col("count") + 1)).alias("rare_log_counts"),
        F.sum(F.log10(share)).alias("rare_log_shares"),
    )


def _train(
    encoded: DataFrame,
    total_tokens: int,
    frequencies: np.ndarray,
    settings: ModelSettings,
) -> np.ndarray:
    """Train for one epoch. Each round starts from the weighted average of the previous round's shard parameters."""
    n_shards = math.ceil(total_tokens / settings.shard_tokens)
    shard_id = F.pmod(F.xxhash64("doc_id", "n_tokens"), max(n_shards, 1)).cast("int")
    sharded = encoded.select(shard_id.alias("shard"), "symbols")
    params = log_bilinear.init_parameters(
        len(frequencies), settings.dimensions, settings.seed
    )
    weighted_sums = (
        F.sum(F.col("vector")[dim] * F.col("weight"))
        for dim in range(settings.dimensions)
    )
    average = F.array(
        *(weighted_sum / F.sum("weight") for weighted_sum in weighted_sums)
    )
    start = 0
    while start < n_shards:
        end = min(_ROUND_GROWTH_FACTOR * start + 1, n_shards)
        round_shards = sharded.where(
            F.col("shard").between(start, end - 1)
        ).repartitionById(end - start, "shard")
        shard_params = round_shards.groupBy("shard").applyInArrow(
            _make_shard_trainer(params, frequencies, settings),
            "row long, weight long, vector array<float>",
        )
        averaged = (
            shard_params.groupBy("row")
            .agg(average.alias("vector"))
            .toArrow()
            .sort_by("row")
        )
        params = (
            np.array(averaged["vector"].to_pylist(), np.float32)
            if len(averaged)
            else params
        )
        start = end
    return params


def _make_shard_trainer(
    initial_params: np.ndarray, frequencies: np.ndarray, settings: ModelSettings
):
    def train_shard(shard: pa.Table) -> pa.Table:
        stream = np.frombuffer(
            b"".join(sorted(shard["symbols"].to_pylist())), np.uint16
        )
        seed = settings.seed + shard["shard"][0].as_py()
        params = log_bilinear.train(
            initial_params, stream, frequencies, settings.rate, seed
        )
        vectors = tokens.to_list_array(
            params.ravel(), settings.dimensions * np.arange(len(params) + 1)
        )
        return pa.table(
            {
                "row": np.arange(len(params)),
                "weight": np.full(len(params), len(stream)),
                "vector": vectors,
            }
        )

    return train_shard


def _tokenise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token hashes and the offsets of each text within it."""
    words = tokens.tokenise_lowercase(texts)
    hashes = np.insert(words.hashes().view(np.int64), words.bounds[1:], _END_TOKEN)
    return hashes, words.bounds + np.arange(len(texts) + 1)


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tokens.chunks(batches, size=8 * tokens.CHUNK_BYTES):
        counts = pc.value_counts(
            pa.chunked_array(
                [_tokenise(chunk["text"])[0] for chunk in tokens.chunks([batch])]
            )
        )
        yield pa.record_batch(
            {"token": counts.field("values"), "count": counts.field("counts")}
        )


def _encode(
    vocabulary: _Vocabulary, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each text as symbols, list its rare tokens, and sum the log counts and shares of its frequent tokens."""
    n_frequent = len(vocabulary.tokens)
    frequent_counts = vocabulary.counts[:-1]
    log_counts = np.append(np.log10(frequent_counts + 1), 0)
    symbol_totals = vocabulary.symbol_counts()[vocabulary.symbols[:-1]]
    log_shares = np.append(
        np.log10(np.maximum(frequent_counts, 1) / np.maximum(symbol_totals, 1)), 0
    )
    for chunk in tokens.chunks(batches, size=2 * tokens.CHUNK_BYTES):
        hashes, offsets = _tokenise(chunk["text"])
        token_ids = (
            pc.index_in(hashes, pa.array(vocabulary.tokens))
            .fill_null(n_frequent)
            .to_numpy()
        )
        rare_positions = np.flatnonzero(token_ids == n_frequent)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "trains": chunk["trains"],
                "n_tokens": np.diff(offsets),
                "log_counts": tokens.segment_sums(log_counts[token_ids], offsets),
                "log_shares": tokens.segment_sums(log_shares[token_ids], offsets),
                "symbols": [
                    part.tobytes()
                    for part in np.split(vocabulary.symbols[token_ids], offsets[1:-1])
                ],
                "rare": tokens.to_list_array(
                    hashes[rare_positions], np.searchsorted(rare_positions, offsets)
                ),
            }
        )


def _score(
    scorer: log_bilinear.Scorer, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in tokens.chunks(batches, "symbols", tokens.CHUNK_BYTES // 16):
        stream = np.frombuffer(b"".join(chunk["symbols"].to_pylist()), np.uint16)
        log_probs = tokens.segment_sums(
            scorer.log_probabilities(stream),
            tokens.counts_to_offsets(chunk["n_tokens"].to_numpy()),
        )
        yield chunk.drop_columns("symbols").append_column(
            "log_symbols", pa.array(log_probs / math.log(10))
        )
