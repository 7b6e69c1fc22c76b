"""Extract the main text of web pages by detecting each host's template with a suffix array.

A host's pages are concatenated into one token stream of tags and words. Its suffix array identifies long n-grams that
repeat across pages. Blocks covered by those n-grams are removed as template, and unique content is kept.

Repetition alone is not enough: ads and reader comments vary between pages, and articles quote each other. Markup is
therefore used as a second signal. Blocks marked as boilerplate are removed. If the markup identifies an article, text
outside it is removed, and text inside it counts as template only if it appears on nearly every page.

Large hosts are split into shards of bounded size. N-grams are first counted across all of the host's pages, and each
shard receives the counts for its own n-grams, so results do not depend on sharding. Each input row produces one output
row, including duplicate rows; duplicate pages count once towards n-gram frequencies. Null or empty HTML produces empty
text, and pages are never truncated. Pages whose URL has no host are grouped as a single host.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.llm import tokens
from ratecast.llm.corpus import broadcast_if_small, column_ddl, stored
from ratecast.llm.frequent import frequent_keys
from ratecast.llm.html_blocks import (
    FURNITURE,
    INVISIBLE_PATTERN,
    UNMARKED,
    Block,
    parse_blocks,
)
from ratecast.llm.packed import (
    ColumnArrays,
    KeyFilter,
    hash_rows,
    group_bounds,
    distinct_row_indices,
    reduce_by_key,
    take,
    varies_in_group,
)
from ratecast.llm.suffix_array import SuffixArray, build_suffix_array
from ratecast.session import get_shuffle_parallelism

_HOST = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
_COVERED_SHARE = 0.8
_LINK_SHARE = 0.6

_RUN = {"key": np.int64, "host": np.int64, "shard": np.int32, "version": np.int64}
_HTML_BYTES_PER_RUN = 10
_MAX_PASSES = 2

# Takes n-gram keys and their host hashes, and returns a boolean mask of the n-grams to count.
_NgramFilter = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class ExtractionSettings:
    """Template detection thresholds and shard size limits.

    An n-gram of `run_tokens` tags and words is template if it appears on `min_share` of a host's pages (minimum two).
    It is also template if it appears on `section_pages` pages, regardless of host size, because each site section may
    have its own template. Inside marked content, it must appear on `content_share` of the host's pages and on at least
    `content_pages` pages. If `use_markup` is false, only repetition is used. Each shard is limited to roughly
    `shard_pages` pages or `shard_bytes` of HTML.
    """

    run_tokens: int = 8
    min_share: float = 0.3
    content_share: float = 0.8
    content_pages: int = 5
    use_markup: bool = True
    shard_pages: int = 128
    shard_bytes: int = 8 << 20
    section_pages: int = 32


def extract_main_text(
    pages: DataFrame, settings: ExtractionSettings = ExtractionSettings()
) -> DataFrame:
    """Extract the main text from pages with columns `page_id, url, html`.

    Returns `page_id, url, text, n_chars, n_blocks, n_template_blocks`. `text` is the retained blocks joined with a
    space. `n_blocks` counts all blocks, and `n_template_blocks` counts those classified as template.
    """
    host_hash = F.xxhash64(
        F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), _HOST, 1))
    )
    pages_with_host = pages.select(
        "page_id",
        "url",
        F.coalesce("html", F.lit("")).alias("html"),
        host_hash.alias("host"),
    )
    html_bytes = F.sum(F.octet_length("html"))
    shards_needed = F.greatest(
        F.count("*") / settings.shard_pages, html_bytes / settings.shard_bytes
    )
    host_stats = pages_with_host.groupBy("host").agg(
        F.ceil(shards_needed).alias("shards"), html_bytes.alias("bytes")
    )
    large_hosts = stored(host_stats.where(F.col("shards") > 1), "large-hosts")
    sharded_pages = pages_with_host.join(
        broadcast_if_small(large_hosts), "host", "left"
    ).select(
        "host",
        "shards",
        F.pmod(F.xxhash64("page_id", "url"), F.coalesce("shards", F.lit(1))).alias(
            "shard"
        ),
        "page_id",
        "url",
        F.regexp_replace("html", INVISIBLE_PATTERN, "").alias("html"),
    )
    counts_ddl = "n_chars long, n_blocks long, n_template_blocks long"
    schema = f"{column_ddl(pages, 'page_id')}, url string, text string, {counts_ddl}"
    ngram_counts = _count_host_ngrams(
        sharded_pages.where(F.col("shards") > 1), large_hosts, settings
    )
    grouped_pages, grouped_counts = (
        df.repartition(
            get_shuffle_parallelism(pages.sparkSession), "host", "shard"
        ).groupBy("host", "shard")
        for df in (sharded_pages.drop("shards"), ngram_counts)
    )
    return grouped_pages.cogroup(grouped_counts).applyInArrow(
        lambda shard, known: _extract_shard(shard, known, settings), schema
    )


def _count_host_ngrams(
    sharded_pages: DataFrame, host_stats: DataFrame, settings: ExtractionSettings
) -> DataFrame:
    """Return `host, shard, keys, pages`: each shard's cross-shard n-grams and their host-wide page counts.

    The host hash is a sentinel key emitted for every page, so its count is the host's page total. N-grams with fewer
    than `section_pages` occurrences are not shuffled, except on hosts with so few distinct pages that those n-grams
    could still be template.
    """

    def estimate_ngram_count(hosts: DataFrame) -> int:
        return (hosts.agg(F.sum("bytes")).first()[0] or 0) // _HTML_BYTES_PER_RUN

    def count_ngrams(
        pages: DataFrame, wanted: _NgramFilter, expected_rows: int
    ) -> DataFrame:
        mapper = partial(_generate_page_ngrams, settings, wanted)
        schema = "host long, shard long, keys array<long>, pages array<long>"
        return reduce_by_key(
            pages, mapper, _RUN, _count_runs, schema, expected_rows, _MAX_PASSES
        )

    def is_frequent(keys: np.ndarray, host_hashes: np.ndarray) -> np.ndarray:
        return frequent_ngrams.admits(keys) | (keys == host_hashes)

    page_html = sharded_pages.select("host", "shard", "html")
    frequent_ngrams = frequent_keys(
        page_html,
        partial(_generate_ngram_keys, settings),
        settings.section_pages,
        estimate_ngram_count(host_stats),
    )
    counts = count_ngrams(page_html, is_frequent, frequent_ngrams.occurrences)

    page_totals = counts.groupBy("host").agg(F.max(F.array_max("pages")).alias("total"))
    min_threshold = min(settings.min_share, settings.content_share) * F.col("total")
    small_hosts = stored(
        host_stats.join(
            page_totals.where(min_threshold < settings.section_pages),
            "host",
            "left_semi",
        ),
        "hosts-of-few-pages",
    )
    if small_hosts.isEmpty():
        return counts
    small_host_pages = page_html.join(
        broadcast_if_small(small_hosts), "host", "left_semi"
    )
    return counts.union(
        count_ngrams(
            small_host_pages,
            lambda keys, host_hashes: ~is_frequent(keys, host_hashes),
            estimate_ngram_count(small_hosts),
        )
    )


def _generate_ngram_keys(
    settings: ExtractionSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    for chunk in tokens.chunks(batches, "html"):
        tokenised, block_offsets = _tokenise_blocks(
            _parse_pages(chunk["html"], settings)
        )
        yield _hash_ngrams(
            tokenised.hashes(),
            tokenised.bounds[2 * block_offsets],
            chunk["host"].to_numpy(),
            settings.run_tokens,
        )[-1]


def _generate_page_ngrams(
    settings: ExtractionSettings,
    wanted: _NgramFilter,
    batches: Iterable[pa.RecordBatch],
    pick: KeyFilter,
) -> Iterator[ColumnArrays]:
    for chunk in tokens.chunks(batches, "html"):
        pages = _parse_pages(chunk["html"], settings)
        hosts = chunk["host"].to_numpy()
        shards = chunk["shard"].to_numpy()
        tokenised, block_offsets = _tokenise_blocks(pages)
        page_idx, _, keys = _hash_ngrams(
            tokenised.hashes(),
            tokenised.bounds[2 * block_offsets],
            hosts,
            settings.run_tokens,
        )
        page_idx = np.append(page_idx, np.arange(len(pages)))
        keys = np.append(keys, hosts)
        selected = np.flatnonzero(wanted(keys, hosts[page_idx]))
        selected = selected[pick(keys[selected])]
        page_idx = page_idx[selected]
        yield {
            "key": keys[selected],
            "host": hosts[page_idx],
            "shard": shards[page_idx],
            "version": _fingerprint_pages(pages)[page_idx],
        }


def _count_runs(runs: ColumnArrays) -> pa.Table:
    """Count the distinct pages containing each n-gram, and group the counts by host and shard.

    N-grams confined to one shard are omitted, because that shard's suffix array already counts all their pages.
    """
    runs = take(runs, varies_in_group(runs["shard"], group_bounds(runs["key"])))
    group_ids = tokens.segment_ids(group_bounds(runs["key"]))
    runs["pages"] = np.bincount(
        group_ids[distinct_row_indices(runs["key"], runs["version"])]
    )[group_ids]
    runs = take(runs, distinct_row_indices(runs["key"], runs["shard"]))
    runs = take(runs, np.lexsort([runs["shard"], runs["host"]]))
    bounds = group_bounds(hash_rows(runs["host"], runs["shard"]))
    shard_columns = {
        name: runs[name][bounds[:-1]].astype(np.int64) for name in ("host", "shard")
    }
    keys, page_counts = (
        tokens.to_list_array(runs[name], bounds) for name in ("key", "pages")
    )
    return pa.table({**shard_columns, "keys": keys, "pages": page_counts})


def _parse_pages(html: pa.Array, settings: ExtractionSettings) -> list[list[Block]]:
    pages = [parse_blocks(page) for page in html.to_pylist()]
    if not settings.use_markup:
        pages = [
            [block._replace(zone=UNMARKED, linked=0) for block in page]
            for page in pages
        ]
    return pages


def _tokenise_blocks(
    pages: list[list[Block]],
) -> tuple[tokens.TokenizedTexts, np.ndarray]:
    """Tokenise each block as two texts (tags, then words), and return them with each page's block offset."""
    parts = pa.array(
        [part for page in pages for block in page for part in (block.tags, block.text)],
        pa.large_string(),
    )
    return tokens.tokenise(*tokens.concatenate(parts)), tokens.counts_to_offsets(
        [*map(len, pages)]
    )


def _fingerprint_pages(pages: list[list[Block]]) -> np.ndarray:
    """Hash each page's text, excluding marked boilerplate, so that duplicate pages share a fingerprint."""
    contents = (
        "\n".join(block.text for block in page if block.zone != FURNITURE)
        for page in pages
    )
    return np.frombuffer(
        b"".join(blake2b(text.encode(), digest_size=8).digest() for text in contents),
        np.int64,
    )


def _hash_ngrams(
    hashes: np.ndarray, bounds: np.ndarray, hosts: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, ...]:
    """Return the page index, token position and key of every n-gram. Keys are salted with the host hash."""
    positions = tokens.concat_ranges(
        bounds[:-1], np.maximum(np.diff(bounds) - ngram_size + 1, 0)
    )
    page_idx = tokens.segment_ids(bounds)[positions]
    return (
        page_idx,
        positions,
        tokens.hash_windows(hashes, ngram_size)[positions] ^ hosts[page_idx],
    )


def _extract_shard(
    shard: pa.Table, known: pa.Table, settings: ExtractionSettings
) -> pa.Table:
    pages = _parse_pages(shard["html"], settings)
    template_flags, strict_template_flags = _flag_template_blocks(
        pages, shard["host"].to_numpy(), known, settings
    )
    texts = [
        _select_main_text(*page)
        for page in zip(pages, template_flags, strict_template_flags)
    ]
    return pa.table(
        {
            "page_id": shard["page_id"],
            "url": shard["url"],
            "text": texts,
            "n_chars": [*map(len, texts)],
            "n_blocks": [*map(len, pages)],
            "n_template_blocks": [*map(sum, template_flags)],
        }
    )


def _flag_template_blocks(
    pages: list[list[Block]],
    hosts: np.ndarray,
    known: pa.Table,
    settings: ExtractionSettings,
) -> list[list[list[bool]]]:
    """Flag the blocks of each page that are covered by repeated n-grams.

    Returns two sets of flags: one for the general threshold and one for the stricter marked-content threshold.
    """
    tokenised, block_offsets = _tokenise_blocks(pages)
    hashes = tokenised.hashes()
    bounds = tokenised.bounds[2 * block_offsets]
    index = build_suffix_array(
        pa.array(hashes).dictionary_encode().indices.to_numpy(),
        bounds,
        settings.run_tokens,
    )
    fingerprints, version_ids = np.unique(
        _fingerprint_pages(pages), return_inverse=True
    )
    page_counts = _count_pages_per_ngram(index, version_ids, settings.run_tokens)
    total_pages = len(fingerprints)

    # The token stream has one separator after each page, so positions are shifted by the page index.
    if len(known):
        page_idx, positions, keys = _hash_ngrams(
            hashes, bounds, hosts, settings.run_tokens
        )
        lookup_idx = pc.index_in(
            pa.array(np.append(keys, hosts[0])), pc.list_flatten(known["keys"])
        )
        host_counts = (
            pc.list_flatten(known["pages"]).take(lookup_idx).fill_null(0).to_numpy()
        )
        page_counts[positions + page_idx] = np.maximum(
            page_counts[positions + page_idx], host_counts[:-1]
        )
        total_pages = max(total_pages, host_counts[-1])
    shift = tokens.segment_ids(block_offsets)
    starts = tokenised.bounds[1::2] + shift
    ends = tokenised.bounds[2::2] + shift
    general_threshold = max(
        2, min(settings.min_share * total_pages, settings.section_pages)
    )
    flags = []
    for threshold in general_threshold, max(
        settings.content_pages, settings.content_share * total_pages
    ):
        ngram_starts = np.flatnonzero(page_counts >= threshold)
        covered_cumsum = tokens.counts_to_offsets(
            tokens.coverage_mask(
                ngram_starts, ngram_starts + settings.run_tokens, len(page_counts)
            )
        )
        is_template = covered_cumsum[ends] - covered_cumsum[
            starts
        ] >= _COVERED_SHARE * (ends - starts)
        flags.append(
            [page.tolist() for page in np.split(is_template, block_offsets[1:-1])]
        )
    return flags


def _count_pages_per_ngram(
    index: SuffixArray, version_ids: np.ndarray, ngram_size: int
) -> np.ndarray:
    """For each position in the token stream, count the distinct pages containing the n-gram that starts there."""
    ngram_ids = np.cumsum(~index.agrees_with_previous(ngram_size)) - 1
    suffix_versions = version_ids[tokens.segment_ids(index.bounds)][index.order]
    pages_per_ngram = np.bincount(
        tokens.distinct(ngram_ids * len(version_ids) + suffix_versions)
        // len(version_ids)
    )
    page_counts = np.empty_like(ngram_ids)
    page_counts[index.order] = pages_per_ngram[ngram_ids]
    return page_counts


def _select_main_text(
    blocks: list[Block], template_flags: list[bool], strict_template_flags: list[bool]
) -> str:
    """Join the non-template blocks in the page's highest-priority content zone."""
    candidates = [
        (block, flag if block.zone == UNMARKED else strict_flag)
        for block, flag, strict_flag in zip(
            blocks, template_flags, strict_template_flags
        )
        if block.zone > UNMARKED
        or block.zone == UNMARKED
        and block.linked < _LINK_SHARE * len(block.text)
    ]
    zone = max((block.zone for block, _ in candidates), default=UNMARKED)
    full_text = " ".join(block.text for block, _ in candidates if block.zone == zone)
    unique_text = " ".join(
        block.text
        for block, is_template in candidates
        if block.zone == zone and not is_template
    )
    # Marked content that is mostly repeated indicates several versions of one article rather than a template.
    return (
        full_text
        if zone > UNMARKED and 4 * len(unique_text) < len(full_text)
        else unique_text
    )
