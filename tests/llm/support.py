"""Helpers for building small synthetic test corpora."""

import random
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lodgeflow.llm.tokenizing import default_tokenizer_path

# Column names that the operators use internally.
CLASHING_NAMES = (
    "blob block content count document findings fingerprint found ids key leads length measures "
    "notices offset origin payload place row score sha1 start text_hash"
).split()


def prose(seed, words=60):
    """Generate sentences of synthetic words. Different seeds produce no shared passages."""
    rng = random.Random(f"prose {seed}")
    syllables = "ka lo mi ne su ta ré vo pe di na ju".split()

    def random_word():
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to", "a"])
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    return " ".join(random_word() + "." * (i % 12 == 11) for i in range(words))


def insulting(seed, words=60):
    """Generate text containing two placeholder toxic words."""
    rng = random.Random(seed)
    tokens = prose(seed, words).split()
    for _ in range(2):
        toxic_word = rng.choice(
            ["grobnik", "Zwurple", "blargh,", "snerkish", "snerkful"]
        )
        tokens.insert(rng.randrange(words), toxic_word)
    return " ".join(tokens)


def make_edge_case_rows():
    """Return rows with nulls, empty and very long texts, duplicates, and one ID with two texts."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\r\v\f"),
        (4, "One"),
        (5, prose(5)),
        (5, prose(5)),
        (6, prose(6)),
        (6, prose(60)),
        (None, prose(7)),
        (None, prose(5)),
        (None, None),
        (-8, "ÄÖ Straße 海景 😀\0 x\N{NO-BREAK SPACE}y İ"),
        (9, prose(9, 40_000)),
        (10, "x" * 30_000),
        (2**62, "na " * 3000),
    ]


def create_test_df(spark, rows, schema="doc_id long, text string"):
    """Create a DataFrame coalesced to three partitions, with extra columns to test name collisions."""
    names = [field.split()[0] for field in schema.split(", ")]
    dtypes = [
        {"string": pa.string()}.get(f.split()[1], pa.int64())
        for f in schema.split(", ")
    ]
    columns = [
        pa.array([row[i] for row in rows], dtype) for i, dtype in enumerate(dtypes)
    ]
    df = spark.createDataFrame(pa.table(columns, names), schema).coalesce(3)
    return df.withColumns({name: F.lit(name) for name in CLASHING_NAMES})


def read_sample_rows(data_dir, name="documents", columns=("doc_id", "text")):
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def collect_filtered_rows(result, source):
    """Assert that a filter preserved the schema and extra columns, and return its IDs and texts."""
    assert result.dtypes == source.dtypes
    rows = result.collect()
    assert all(list(row[-len(CLASHING_NAMES) :]) == CLASHING_NAMES for row in rows)
    return [(row.doc_id, row.text) for row in rows]


def tokenize(text, eos_id):
    """Return the token IDs for the whole text, followed by ``eos_id``."""
    return np.array(
        _tokenizer().encode(text or "", add_special_tokens=False).ids + [eos_id], "<u4"
    )


@cache
def _tokenizer():
    return Tokenizer.from_file(default_tokenizer_path())
