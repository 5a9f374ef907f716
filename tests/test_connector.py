"""Tests for syncing through a connector, using a fake that stores each collection in one file."""

import json
import pickle
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from lodgeflow.cli import main
from tests.support import read_table


@pytest.fixture(scope="module")
def connector(spark):
    """Register a fake data source and return its format name.

    The classes are defined locally so they are pickled by value when sent to workers.
    """

    class Reader(DataSourceReader):
        def __init__(self, file):
            self.file = file

        def read(self, partition):
            yield from pickle.loads(self.file.read_bytes())[1]

    class Writer(DataSourceWriter):
        def __init__(self, file, schema):
            self.file, self.schema = file, schema

        def write(self, rows):
            message = WriterCommitMessage()
            message.rows = list(rows)
            return message

        def commit(self, messages):
            rows = [row for message in messages for row in message.rows]
            self.file.write_bytes(pickle.dumps((self.schema, rows)))

    class StandIn(DataSource):
        def schema(self):
            return pickle.loads(Path(self.options["collection"]).read_bytes())[0]

        def reader(self, schema):
            return Reader(Path(self.options["collection"]))

        def writer(self, schema, overwrite):
            if not overwrite:
                raise ValueError("a sync must replace the collection")
            return Writer(Path(self.options["collection"]), schema)

    spark.dataSource.register(StandIn)
    return "StandIn"


def test_each_stage_accepts_a_connector(spark, connector, tmp_path, capsys):
    def create_endpoint(name):
        config = {"format": connector, "options": {"collection": f"{tmp_path}/{name}"}}
        (tmp_path / f"{name}.json").write_text(json.dumps(config))
        return f"@{tmp_path}/{name}.json"

    listings_df = spark.range(3).selectExpr(
        "string(id) AS _id",
        "'Loft' AS property_type",
        "named_struct('country', 'Peru', 'street', 'Lima') AS address",
        "CAST(10 + id AS decimal(18,2)) AS price",
    )
    listings_df.write.format(connector).mode("overwrite").save(
        collection=f"{tmp_path}/source"
    )
    split_dir = f"{tmp_path}/split"
    target_endpoint = create_endpoint("loaded")
    load_args = [
        "--source",
        split_dir,
        "--target",
        target_endpoint,
        "--quarantine",
        f"{tmp_path}/rejected",
    ]
    assert (
        main(["split", "--source", create_endpoint("source"), "--target", split_dir])
        == 0
    )
    assert main(["load-dimensions", *load_args]) == 0
    assert (
        main(["reports", "1", "--split", split_dir, "--collection", target_endpoint])
        == 0
    )
    assert "|1|Loft|Peru|3|11.0|" in capsys.readouterr().out.replace(" ", "")
