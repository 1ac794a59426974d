"""Readers: fixed schemas and scan spreading."""

from __future__ import annotations

from hmis_analytics.sources.tables import DATA_VALUES_SCHEMA, ExportTables, read_table, spread


def test_tables_are_read_with_their_fixed_schema(spark, small_dir):
    assert read_table(spark, small_dir, "data_values").schema == DATA_VALUES_SCHEMA


def test_spread_only_when_splits_are_fewer_than_cores(spark, scratch):
    cores = spark.sparkContext.defaultParallelism
    one = spark.range(100).coalesce(1)
    assert spread(one).rdd.getNumPartitions() == cores
    many = spark.range(100).repartition(cores * 2)
    assert spread(many).rdd.getNumPartitions() == cores * 2


def test_spread_keeps_every_row(spark, small_dir):
    tables = ExportTables(spark, small_dir)
    assert tables.data_values.count() == read_table(spark, small_dir, "data_values").count()
    assert sorted(tables.data_values.collect(), key=str) == sorted(read_table(spark, small_dir, "data_values").collect(), key=str)
