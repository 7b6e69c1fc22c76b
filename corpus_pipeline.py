"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus directory, and processes the full output of the
previous stage. All stages but the last preserve their input columns, regardless of name. Null and empty texts pass
the filters and contribute nothing to the mix, long texts are not truncated, and empty input produces empty output.
Duplicate rows are removed during near-duplicate removal. Rows without an id are filtered and redacted, but not
deduplicated or mixed.
"""

from pyspark.sql import DataFrame, SparkSession

from ratecast.llm import mixing
from ratecast.llm.corpus import fold, read_table, stored
from ratecast.llm.decontamination import drop_contaminated
from ratecast.llm.jaccard_join import JoinSettings, drop_near_duplicates
from ratecast.llm.queries import SOURCE_WEIGHTS
from ratecast.llm.secret_scan import redact_secrets
from ratecast.llm.toxicity import fit_toxicity


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the corpus labels, holding out one of five folds, and drop flagged documents."""
    labels = read_table(spark, sf_dir, "labels").where(fold(5) != 0)
    return fit_toxicity(read_table(spark, sf_dir, "documents"), labels).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (5-word shingles, Jaccard similarity threshold 0.8)."""
    return drop_near_duplicates(docs, JoinSettings(shingle_words=5, percent=80))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping any documents."""
    return redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training mix as text chunks. Order by `slot` and `slot_offset` to get the training stream."""
    sizes = mixing.compute_document_sizes(docs)
    targets = mixing.allocate_source_targets(
        sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)
    )
    return mixing.with_piece_text(mixing.build_schedule(sizes, targets), docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each stage's output as Parquet for the next to read."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
