"""Five-stage pipeline that turns raw documents into packed training sequences.

Toxicity filtering runs before deduplication, so the document retained from each near-duplicate
cluster is never toxic. Documents that overlap the benchmark are dropped next. The remaining
documents have their secrets redacted and are then tokenized and packed.

Every stage takes a session, the previous stage's output and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All but the last preserve the input columns,
including extra columns of any name. Texts are never truncated, null text is treated as empty, and
empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from lodgeflow.llm import decontamination, packing, secret_scans, simhash, toxicity
from lodgeflow.llm.corpus import read_table
from lodgeflow.sources.outputs import Table
from lodgeflow.sources.scratch import materialize, new_scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels outside the 20% holdout set.

    Rows are classified by text only, so empty texts, null ids and non-toxic duplicates are kept.
    """
    train_labels = read_table(spark, sf_dir, "labels").filter(~toxicity.held_out())
    model = toxicity.train_toxicity(
        read_table(spark, sf_dir, "documents"), train_labels
    )
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each SimHash cluster.

    Null ids sort last, identical rows are deduplicated, and texts without words form one cluster.
    """
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain an entire item.

    Rows are matched on text only. An empty benchmark drops nothing.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder, keeping all documents.

    Rows without secrets, including those with null text, are unchanged.
    """
    return secret_scans.redact_secrets(
        docs, Table(spark, new_scratch_path(spark, "ledger"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and its position in a training sequence.

    All rows are packed, including duplicates and null ids. Empty text gives one single-token chunk.
    """
    return packing.pack_documents(docs).pieces


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
