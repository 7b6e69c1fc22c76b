"""Dense text feature extraction and lexicon learning for the toxicity model."""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.llm import tokens
from ratecast.llm.corpus import batch_column, limit_arrow_batch_size

# Common English insults. They provide a fallback signal when there are too few labels to learn a lexicon.
INSULTS = (
    "asshole bastard bitch clown disgusting dumb fool garbage idiot idiots imbecile jerk loser losers moron morons "
    "pathetic scum stupid trash ugly worthless"
).split()
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = "you your yours yourself du dich dir dein euch tu toi vous votre tú usted ustedes vosotros".split()

FEATURES = (
    "log_words",
    "insult_count",
    "insult_density",
    "strongest_term",
    "second_strongest_term",
    "lexicon_weight",
    "lexicon_density",
    "lexicon_significance",
    "second_person_density",
    "second_person_proximity",
    "capital_rate",
    "exclamation_rate",
    "symbol_rate",
    "obfuscation_rate",
)

_STEM_BYTES = range(4, 9)
_MAX_USES_PER_TEXT = 8
_MIN_WEIGHT = 0.2
_CONFIDENCE = 2.0
_LETTERS = bytes(byte >= 0x80 or chr(byte).isalpha() for byte in range(256))
# Leetspeak characters used to obfuscate words, and the translation table that maps them back to letters.
_DISGUISES = b"013457@$!*"
_UNDISGUISE = bytes.maketrans(_DISGUISES, b"oieastasi*")


class Lexicon(NamedTuple):
    """Hashes of words and stems, each weighted from 0 to 1 by how strongly it indicates toxicity.

    Row f of `weights` is learned with fold f held out, so the trees can train on out-of-fold features without label
    leakage. The last row is learned from all folds. The last column is all zeros and is used for out-of-lexicon terms.
    """

    terms: np.ndarray
    weights: np.ndarray


def learn_lexicon(
    examples: DataFrame, folds: int, toxic_share: float, max_terms: int
) -> Lexicon:
    """Learn the top `max_terms` terms by toxicity weight from examples with columns `text, label, fold`."""
    partial_counts = examples.select("text", "label", "fold").mapInArrow(
        _count_terms, "term long, cell long, uses long"
    )
    cell_sums = [
        F.sum(F.when(F.col("cell") == cell, F.col("uses")).otherwise(0))
        for cell in range(2 * folds)
    ]
    cell_names = [f"cell_{cell}" for cell in range(2 * folds)]
    term_counts = partial_counts.groupBy("term").agg(
        *(cell_sum.alias(name) for cell_sum, name in zip(cell_sums, cell_names))
    )
    clean = [*map(F.col, cell_names[0::2])]
    toxic = [*map(F.col, cell_names[1::2])]
    held_out_counts = [*zip(toxic, clean), (0, 0)]
    out_of_fold_counts = F.array(
        *(
            F.array(sum(toxic) - held_out[0], sum(clean) - held_out[1])
            for held_out in held_out_counts
        )
    )
    # Use `transform` because inlining the formula once per fold produces very large, slow generated code.
    fold_weights = F.transform(
        out_of_fold_counts,
        lambda counts: _term_weight(counts[0], counts[1], toxic_share),
    )
    weighted_terms = term_counts.where(sum(toxic) > 0).select(
        "term", F.explode(F.array(fold_weights)).alias("weights")
    )
    max_weight = F.array_max("weights")
    top_terms = (
        weighted_terms.where(max_weight >= _MIN_WEIGHT)
        .orderBy(max_weight.desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    weights = np.array(top_terms["weights"].to_pylist()).reshape(-1, folds + 1).T
    return Lexicon(
        top_terms["term"].to_numpy(),
        np.pad(np.where(weights >= _MIN_WEIGHT, weights, 0), [(0, 0), (0, 1)]),
    )


def with_features(rows: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace `text` with the `FEATURES` columns. `fold` selects the row of lexicon weights; -1 uses all folds."""
    fields = ", ".join(f"{name} double" for name in FEATURES)
    features = batch_column(
        partial(_feature_batches, lexicon), f"struct<{fields}>", "text", "fold"
    )
    return limit_arrow_batch_size(rows).select(
        *rows.drop("text").columns, F.inline(F.array(features))
    )


def _term_weight(toxic: Column, clean: Column, toxic_share: float) -> Column:
    """Return the Wilson lower bound on a term's precision, rescaled so the toxic base rate maps to 0 and 1 to 1."""
    total, z_squared = toxic + clean, _CONFIDENCE**2
    margin = _CONFIDENCE * F.sqrt(
        toxic * clean / F.greatest(total, F.lit(1)) + z_squared / 4
    )
    return ((toxic + z_squared / 2 - margin) / (total + z_squared) - toxic_share) / (
        1 - toxic_share
    )


def _find_byte_positions(data: bytes, characters: bytes) -> np.ndarray:
    return np.flatnonzero(
        np.frombuffer(
            data.translate(bytes(byte in characters for byte in range(256))), np.bool_
        )
    )


def _deobfuscate_words(
    data: bytes, offsets: np.ndarray
) -> tuple[tokens.TokenizedTexts, np.ndarray]:
    """Return lowercase tokens with leetspeak such as 'id1ot' normalised, and the positions of the obfuscated bytes."""
    is_letter = np.frombuffer(data.translate(_LETTERS), np.bool_)
    positions = _find_byte_positions(data, _DISGUISES)
    positions = positions[is_letter[positions - 1] & is_letter[positions + 1]]
    normalised = np.frombuffer(data.lower(), np.uint8).copy()
    normalised[positions] = np.frombuffer(_UNDISGUISE, np.uint8)[normalised[positions]]
    return tokens.tokenise(normalised.tobytes(), offsets, _LETTERS), positions


class _Vocabulary(NamedTuple):
    """Dictionary-encoded words of a chunk. `numbers` maps each token to a row of `terms`: word hash, stem hashes."""

    numbers: np.ndarray
    terms: np.ndarray


def _build_vocabulary(words: tokens.TokenizedTexts) -> _Vocabulary:
    encoded = pa.array(words.hashes()).dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    word_hashes = encoded.dictionary.to_numpy()
    token_indices = np.empty(len(word_hashes), np.int64)
    token_indices[word_ids] = np.arange(len(word_ids))
    starts = words.starts[token_indices]
    lengths = (words.ends - words.starts)[token_indices]
    # Invert stem hashes so they don't collide with an identical word. Words too short for a stem reuse the word hash.
    stem_hashes = [
        np.where(
            lengths >= size,
            ~tokens.hash_ranges(words.data, starts, np.full_like(starts, size)),
            word_hashes,
        )
        for size in _STEM_BYTES
    ]
    return _Vocabulary(
        word_ids, np.column_stack([word_hashes, *stem_hashes]).view(np.int64)
    )


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts (`uses`) by `term` and `cell`, where `cell` is `2 * fold + label`.

    Within a text, a stem is counted once per distinct word with that prefix, up to a cap. This lets a few labelled
    texts with several variants of a stem establish its weight, while preventing any single text from dominating.
    """
    for chunk in tokens.chunks(batches):
        words, _ = _deobfuscate_words(*tokens.concatenate(chunk["text"]))
        vocabulary = _build_vocabulary(words)
        doc_terms = []
        doc_counts = []
        for word_ids in np.split(vocabulary.numbers, words.bounds[1:-1]):
            word_hashes, stem_hashes = np.hsplit(
                vocabulary.terms[tokens.distinct(word_ids)], [1]
            )
            terms, counts = np.unique(
                np.append(word_hashes, stem_hashes[stem_hashes != word_hashes]),
                return_counts=True,
            )
            doc_terms.append(terms)
            doc_counts.append(np.minimum(counts, _MAX_USES_PER_TEXT))
        cells = np.repeat(
            2 * chunk["fold"].to_numpy().astype(np.int64) + chunk["label"].to_numpy(),
            [*map(len, doc_terms)],
        )
        columns = {
            "term": np.concatenate(doc_terms),
            "cell": cells,
            "uses": np.concatenate(doc_counts),
        }
        aggregated = (
            pa.table(columns)
            .group_by(["term", "cell"], use_threads=False)
            .aggregate([("uses", "sum")])
        )
        yield from aggregated.rename_columns(list(columns)).to_batches()


def _is_in_word_list(vocabulary: _Vocabulary, word_list: list[str]) -> np.ndarray:
    hashes = tokens.tokenise_lowercase(pa.array(word_list)).hashes().view(np.int64)
    return np.isin(vocabulary.terms[:, 0], hashes)[vocabulary.numbers]


def _feature_batches(
    lexicon: Lexicon, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.Array]:
    for chunk in tokens.chunks(batches):
        data, offsets = tokens.concatenate(chunk["text"])
        words, obfuscated_positions = _deobfuscate_words(data, offsets)
        features = _compute_word_features(words, chunk["fold"].to_numpy(), lexicon)
        positions_by_feature = {
            "capital_rate": _find_byte_positions(data, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
            "exclamation_rate": _find_byte_positions(data, b"!?"),
            "symbol_rate": _find_byte_positions(data, b"#$%&*@"),
            "obfuscation_rate": obfuscated_positions,
        }
        for name, positions in positions_by_feature.items():
            features[name] = np.diff(np.searchsorted(positions, offsets)) / np.diff(
                offsets
            )
        yield pa.StructArray.from_arrays(
            [features[name].astype(np.float64) for name in FEATURES], FEATURES
        )


def _compute_word_features(
    words: tokens.TokenizedTexts, folds: np.ndarray, lexicon: Lexicon
) -> dict[str, np.ndarray]:
    num_docs = len(folds)
    doc_indices = tokens.segment_ids(words.bounds)
    vocabulary = _build_vocabulary(words)
    oov_index = len(lexicon.terms)
    lexicon_indices = pc.index_in(
        vocabulary.terms.ravel(), pa.array(lexicon.terms, pa.int64())
    ).fill_null(oov_index)
    lexicon_indices = lexicon_indices.to_numpy().reshape(vocabulary.terms.shape)
    is_insult = _is_in_word_list(vocabulary, INSULTS)
    matches = np.flatnonzero(
        (lexicon_indices.min(axis=1) < oov_index)[vocabulary.numbers] | is_insult
    )
    match_docs = doc_indices[matches]
    weights = lexicon.weights[
        folds[match_docs, None], lexicon_indices[vocabulary.numbers[matches]]
    ].max(axis=1)

    # Keep the top two weights per document: one rare word may be noise, but two are a more reliable signal.
    order = np.lexsort([-weights, match_docs])
    rank = np.arange(len(matches)) - np.searchsorted(match_docs, match_docs)
    top_weights = np.zeros((2, num_docs))
    top_weights[rank[rank < 2], match_docs[rank < 2]] = weights[order][rank < 2]

    pronoun_positions = np.flatnonzero(_is_in_word_list(vocabulary, SECOND_PERSON))
    proximity = np.zeros(num_docs)
    np.maximum.at(
        proximity,
        match_docs,
        np.maximum(weights, is_insult[matches])
        / _nearest_marker_distances(matches, pronoun_positions, doc_indices),
    )

    word_counts = np.maximum(np.diff(words.bounds), 1)
    insult_count = np.bincount(match_docs, is_insult[matches], num_docs)
    total_weight = np.bincount(match_docs, weights**4, num_docs)
    return {
        "log_words": np.log(word_counts),
        "insult_count": insult_count,
        "insult_density": insult_count / word_counts,
        "strongest_term": top_weights[0],
        "second_strongest_term": top_weights[1],
        "lexicon_weight": total_weight,
        "lexicon_density": total_weight / word_counts,
        "lexicon_significance": total_weight / np.sqrt(word_counts),
        "second_person_density": np.bincount(
            doc_indices[pronoun_positions], minlength=num_docs
        )
        / word_counts,
        "second_person_proximity": proximity,
    }


def _nearest_marker_distances(
    positions: np.ndarray, markers: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    """Return each position's token distance (at least 1) to the nearest marker in its document, or inf if none."""
    distances = np.full(len(positions), math.inf)
    for offset in (-1, 0) if len(markers) else ():
        candidates = markers.take(
            np.searchsorted(markers, positions) + offset, mode="clip"
        )
        distances = np.where(
            doc_indices[candidates] == doc_indices[positions],
            np.minimum(distances, np.abs(candidates - positions)),
            distances,
        )
    return np.maximum(distances, 1)
