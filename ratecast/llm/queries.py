"""Query entry points that run each text operator on a corpus folder. Each takes `(spark, folder)` and returns a report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.llm import mixing
from ratecast.llm.corpus import fold, read_table
from ratecast.llm.decontamination import find_benchmark_matches
from ratecast.llm.html_extraction import extract_main_text
from ratecast.llm.jaccard_join import JoinSettings, cluster_similar_documents
from ratecast.llm.language_id import fit_language_model
from ratecast.llm.language_model import score_texts
from ratecast.llm.quality import LINE_RULES, clean_lines
from ratecast.llm.secret_scan import BASE_KINDS, find_secrets
from ratecast.llm.substring_dedup import remove_passages, find_duplicate_passages
from ratecast.llm.toxicity import fit_toxicity

# Mixing weights, assigned to the sources in round-robin order.
SOURCE_WEIGHTS = (3, 1, 2)


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents, linking those with at least 85% Jaccard similarity on 4-word shingles."""
    return cluster_similar_documents(
        read_table(spark, folder, "documents"),
        JoinSettings(shingle_words=4, percent=85),
    )


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark, with a digest of the matched item ids."""
    matches_df = find_benchmark_matches(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    item_ids = F.sort_array(
        F.array_distinct(
            F.array_compact(F.col("matches.item_id").cast("array<string>"))
        )
    )
    return matches_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.zeroifnull(F.array_max("matches.longest")).alias("longest_match"),
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's text statistics, removed line counts, and whether it passes the quality filter."""
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    removal_cols = ["lost_chars", *(f"n_{rule}_lines" for rule in LINE_RULES)]
    cleaned_df = clean_lines(read_table(spark, folder, "documents"))
    return cleaned_df.select("doc_id", *stat_cols, "base_failed", "kept", *removal_cols)


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out one fifth of the labels from training."""
    docs_df = read_table(spark, folder, "documents")
    is_held_out = fold(5) == 0
    scores_df = fit_toxicity(
        docs_df, read_table(spark, folder, "labels").where(~is_held_out)
    ).score(docs_df)
    predicted = (F.col("score") >= 0.5).cast("int")
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words sampled per document for a mix of 150% of the corpus, with its source's size and target."""
    sizes = mixing.compute_document_sizes(read_table(spark, folder, "documents"))
    targets = mixing.allocate_source_targets(
        sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)
    )
    return mixing.count_sampled_words(
        sizes, targets, mixing.build_schedule(sizes, targets)
    )


def lm_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log probability under neural and unigram language models, holding out one seventh."""
    is_held_out = fold(7) == 2
    scores_df = score_texts(read_table(spark, folder, "documents"), ~is_held_out)
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), *scores_df.columns[1:]
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's most likely language and its probability, holding out one quarter from training."""
    docs_df = read_table(spark, folder, "documents")
    is_held_out = fold(4) == 2
    predictions_df = fit_language_model(docs_df.where(~is_held_out)).predict(docs_df)
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), *predictions_df.columns[1:]
    )


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, folder, "pages"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report credentials per document: counts and a digest of the base findings, and all spans as kind:start:end."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return find_secrets(
        read_table(spark, folder, "documents"), whole_assignments=True
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 or more words that are exact or near duplicates of text in an earlier document."""
    docs_df = read_table(spark, folder, "documents")
    return remove_passages(docs_df, find_duplicate_passages(docs_df))
