"""License detection: classify each paragraph, then confirm matches by template similarity."""

from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm import arrays
from lodgeflow.llm.batches import Texts, map_text_chunks
from lodgeflow.llm.corpus import doc_id, read_table, text_or_empty
from lodgeflow.llm.license_model import MIN_SIMILARITY, UNKNOWN, LicenseModel
from lodgeflow.llm.license_texts import TEMPLATES

# Extracted web text has one paragraph per line. For hard-wrapped files, split on a blank line.
PARAGRAPH_BREAK = "\n"

# Limits on the sample of corpus paragraphs used to train the unknown class.
SAMPLE_PARAGRAPHS = 2000
SAMPLE_PARAGRAPH_CHARS = 4000

_PARAGRAPH_BATCH_SIZE = 1 << 13
_NOTICES_SCHEMA = "array<struct<paragraph: long, family: string, probability: double, similarity: double>>"


def train_license_model(
    documents: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    sample_paragraphs: int = SAMPLE_PARAGRAPHS,
    paragraph_break: str = PARAGRAPH_BREAK,
) -> LicenseModel:
    """Train a classifier for the license families in ``templates``, with corpus text as negatives.

    No labels are needed. Up to ``sample_paragraphs`` paragraphs are sampled by hash. If the sample
    is empty, the unknown class is trained on the built-in negative examples only.
    """
    sample_modulus = max(1, documents.count() // max(1, sample_paragraphs))
    paragraphs = F.split(text_or_empty(), rf"\Q{paragraph_break}\E")
    sample = (
        documents.filter(F.xxhash64("doc_id", "text") % sample_modulus == 0)
        .select(F.explode(paragraphs).alias("paragraph"))
        .filter(F.length("paragraph").between(1, SAMPLE_PARAGRAPH_CHARS))
        .distinct()
        .orderBy(F.xxhash64("paragraph"))
        .take(sample_paragraphs)
    )
    return LicenseModel.fit(templates, [row.paragraph for row in sample])


def scan_licenses(
    documents: DataFrame,
    model: LicenseModel,
    min_similarity: float = MIN_SIMILARITY,
    paragraph_break: str = PARAGRAPH_BREAK,
) -> DataFrame:
    """Return ``doc_id``, ``notices``, sorted confirmed ``families`` and ``license`` for each row.

    A notice records a ``paragraph`` (zero-based index) classified as a license ``family``, with
    its ``probability`` and its ``similarity`` to that family's closest template. It is confirmed
    if the similarity is at least ``min_similarity``. ``license`` is the family of the most probable
    confirmed notice, with ties going to the earliest paragraph, or "unknown" if there is none.

    Null or empty text has no notices. Each input row produces one output row, including duplicates
    and rows with a null id. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    notices = map_text_chunks(
        partial(_detect_notices, model, paragraph_break),
        text_or_empty(),
        _NOTICES_SCHEMA,
    )
    confirmed = F.filter(
        "notices", lambda notice: notice["similarity"] >= min_similarity
    )
    ranked = F.transform(
        confirmed,
        lambda n: F.struct(
            -n["probability"], n["paragraph"], n["family"].alias("family")
        ),
    )
    return documents.select(doc_id(), notices.alias("notices")).withColumns(
        {
            "families": F.sort_array(F.array_distinct(confirmed["family"])),
            "license": F.coalesce(F.array_min(ranked)["family"], F.lit(UNKNOWN)),
        }
    )


def query_scan_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's license, confirmed families and notice counts for review."""
    documents = read_table(spark, sf_dir, "documents")
    unconfirmed = F.filter(
        "notices", lambda notice: notice["similarity"] < MIN_SIMILARITY
    )
    return scan_licenses(documents, train_license_model(documents)).select(
        "doc_id",
        "license",
        F.array_join("families", ",").alias("families"),
        F.size("notices").alias("n_notices"),
        F.size(unconfirmed).alias("n_unconfirmed"),
        F.array_max("notices.probability").alias("probability"),
    )


def _detect_notices(
    model: LicenseModel, paragraph_break: str, texts: Texts
) -> pa.Array:
    paragraph_lists = pc.split_pattern(texts.to_arrow(), paragraph_break)
    paragraphs = paragraph_lists.flatten()
    doc_offsets = paragraph_lists.offsets.to_numpy()
    doc_indices, notices = [], []
    for batch_start in range(0, len(paragraphs), _PARAGRAPH_BATCH_SIZE):
        batch = paragraphs.slice(batch_start, _PARAGRAPH_BATCH_SIZE)
        probabilities = model.probabilities(Texts.of(batch))
        match_indices = np.flatnonzero(probabilities.argmax(1))
        family_indices = probabilities[match_indices].argmax(1)
        doc_indices.append(
            arrays.find_segment_indices(batch_start + match_indices, doc_offsets)
        )
        notices.append(
            arrays.build_struct_array(
                paragraph=batch_start + match_indices - doc_offsets[doc_indices[-1]],
                family=pa.array(model.families).take(family_indices),
                probability=probabilities[match_indices, family_indices],
                similarity=model.similarity(
                    Texts.of(batch.take(match_indices)), family_indices
                ),
            )
        )
    return arrays.build_list_array(
        np.concatenate(doc_indices), len(texts), pa.concat_arrays(notices)
    )
