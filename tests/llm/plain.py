"""Brute-force reference implementations of the text operators in pure Python."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def tokenize_lowercase(text, pattern=WORD_PATTERN):
    return pattern.findall((text or "").encode().lower().decode())


def windows(words, ngram_size):
    return [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]


def fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def digest(parts):
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def shingles(text, shingle_size):
    words = tokenize_lowercase(text)
    return frozenset(windows(words, min(shingle_size, len(words))) if words else [])


def links(texts, shingle_size, threshold_pct):
    """Return the Jaccard similarity of every pair of document ids that meets the threshold."""
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in sorted(texts.items())
    }
    similarities = {}
    for (left_id, a), (right_id, b) in combinations(shingle_sets.items(), 2):
        if a and b and 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b)):
            overlap = len(a & b)
            if 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap):
                similarities[left_id, right_id] = overlap / (len(a) + len(b) - overlap)
    return similarities


def find_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def compute_similarity_groups(texts, shingle_size, threshold_pct):
    component_ids = find_connected_components(
        texts, links(texts, shingle_size, threshold_pct)
    )
    return [
        (doc_id, len(shingles(text, shingle_size)), component_ids[doc_id])
        for doc_id, text in texts.items()
    ]


def compute_contamination(texts, benchmark_items, ngram_size=10):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        if words := tokenize_lowercase(text, ALPHANUMERIC_PATTERN):
            for ngram in windows(words, min(ngram_size, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, text in texts.items():
        words = tokenize_lowercase(text, ALPHANUMERIC_PATTERN)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start, ngram in enumerate(windows(words, length)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram] - {None}
        yield doc_id, len(words), len(hit_positions), len(matched_ids), digest(
            sorted(map(str, matched_ids))
        ), bool(hit_positions)


def compute_text_statistics(text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngram_counts = Counter(windows(words, 8))
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(windows(words, 8))
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    is_low_quality = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        is_low_quality,
    )


def compute_mix_targets(source_sizes):
    """Return each source's target size, capping sources and redistributing the excess until none exceeds its cap."""
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)}
    capped = {}
    while True:
        remaining_budget = Fraction(3, 2) * sum(source_sizes.values()) - sum(
            capped.values()
        )
        total_weight = sum(
            weights[source] for source in sources if source not in capped
        )
        shares = {
            source: remaining_budget * weights[source] / total_weight
            for source in sources
            if source not in capped
        }
        newly_capped = {
            source: 2 * source_sizes[source]
            for source in shares
            if shares[source] > 2 * source_sizes[source]
        }
        if not newly_capped:
            return {
                source: float(target) for source, target in (capped | shares).items()
            }
        capped |= newly_capped


def compute_unigram_scores(texts, is_training_doc):
    tokens_by_doc = {
        doc_id: [*tokenize_lowercase(text), None] for doc_id, text in texts.items()
    }
    counts = Counter(
        token
        for doc_id, tokens in tokens_by_doc.items()
        if is_training_doc(doc_id)
        for token in tokens
    )
    total = counts.total()
    for doc_id, tokens in tokens_by_doc.items():
        score = math.fsum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        yield doc_id, len(tokens), sum(
            token in counts for token in tokens
        ), total, score


def base_secrets(text, whole_matches=False):
    rules = [
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            12,
        ),
        ("access", r"AKIA[A-Z0-9]+", 0, 18),
        ("hex", r"[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def find_duplicate_word_positions(texts, ngram_size):
    """Return each document's word positions covered by an n-gram that also occurs in a document with a lower id."""
    first_doc_ids = {}
    duplicate_positions = {doc_id: set() for doc_id in texts}
    for doc_id, text in sorted(texts.items()):
        for start, ngram in enumerate(windows(tokenize_lowercase(text), ngram_size)):
            if first_doc_ids.setdefault(hash(ngram), doc_id) != doc_id:
                duplicate_positions[doc_id].update(range(start, start + ngram_size))
    return duplicate_positions


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[-1] + 1))
    return row[-1]
