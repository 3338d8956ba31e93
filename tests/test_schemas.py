"""Declared input schemas agree with the stored tables' own Parquet schemas."""

import os

import pytest

from feedlens.schemas import TABLE_SCHEMAS


@pytest.mark.parametrize("name", sorted(TABLE_SCHEMAS))
@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_declared_schema_matches_files(spark, data_root, name, folder):
    path = os.path.join(data_root, folder, f"{name}.parquet")
    stored = spark.read.parquet(path).schema
    declared = TABLE_SCHEMAS[name]
    assert [(f.name, f.dataType) for f in stored.fields] == [(f.name, f.dataType) for f in declared.fields]
