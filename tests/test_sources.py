"""Tests for folder, catalog and JDBC sources. JDBC tests use Derby embedded in the Spark JVM."""

import uuid

import pytest

from bedledger.jobs.rules import current_rules, rule_recency_rank
from bedledger.schemas import TABLE_SCHEMAS
from bedledger.sources.tables import (
    CatalogSource,
    FolderSource,
    SourceError,
    DenylistOverrideSource,
    read_validated_tables,
    read_table,
)
from bedledger.sources.warehouse import Partitioning, WarehouseSource
from tests.support import assert_same_rows, run_sql_definition, get_physical_plan, table

WAREHOUSE_SETUP_SQL = """
    CREATE TABLE homes (
        residence_name VARCHAR(40), core_residence_name VARCHAR(40), residence_category VARCHAR(40),
        estate_gender VARCHAR(40), room_count BIGINT, bed_count INT, micromarket_id VARCHAR(40)
    );
    CREATE TABLE micromarkets (uuid VARCHAR(40), micromarket_name VARCHAR(40), city_id VARCHAR(40));
    CREATE TABLE cities (uuid VARCHAR(40), city_name VARCHAR(40));
    INSERT INTO homes VALUES
        ('Ash ', '', 'éco', 'MIXED', 1, 2, 'm1'), ('Ash ', '', 'éco', 'MIXED', 1, 2, 'm1'),
        ('Elm', 'Dropped ', NULL, NULL, NULL, NULL, NULL), ('Fir', 'F', 'x', 'MALE', 90, 9, 'm1 '),
        ('A Dropped B', 'G', 'x', 'MALE', 5, 5, 'm1'), ('Ivy', NULL, 'x', 'MALE', 5, 5, 'm1');
    INSERT INTO micromarkets VALUES ('m1', 'Old Town', 'c1');
    INSERT INTO cities VALUES ('c1', 'Arden');
    CREATE TABLE saves (moment TIMESTAMP, saved_on DATE, share DECIMAL(5, 2), same INT);
    INSERT INTO saves VALUES ('2023-05-05 10:00:00.123456', '2023-05-05', 1.5, 1),
        ('2024-01-01 00:00:00', '2024-01-01', 20, 1), ('2025-01-01 00:00:00', '2025-01-01', 40, 1),
        (NULL, NULL, NULL, NULL)
"""


@pytest.fixture(scope="module")
def warehouse(spark):
    java = spark._jvm.java
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    connection = java.sql.DriverManager.getConnection(f"{url};create=true")
    for statement in WAREHOUSE_SETUP_SQL.split(";"):
        connection.createStatement().execute(statement)
    connection.close()
    partitioning = {"residences": Partitioning("room_count", 2, 8, 3)}
    return WarehouseSource(
        url, tables={"residences": "homes"}, partitioning=partitioning
    )


def test_missing_table_or_column_raises(spark, tmp_path):
    with pytest.raises(SourceError, match="cities can't be read"):
        read_validated_tables(spark, tmp_path, "cities")
    table(spark, "cities").drop("city_name").write.parquet(
        str(tmp_path / "cities.parquet")
    )
    with pytest.raises(SourceError, match="lacks the columns city_name"):
        read_validated_tables(spark, tmp_path, "cities")


def test_partition_directories_do_not_change_schema(spark, tmp_path):
    cities_df = table(spark, "cities", [("c1", "Arden")]).selectExpr(
        "*", "2024 AS year"
    )
    cities_df.write.partitionBy("year", "uuid").parquet(str(tmp_path / "all towns"))
    (result_df,) = read_validated_tables(
        spark, FolderSource(str(tmp_path), {"cities": "all towns"}), "cities"
    )
    assert result_df.collect() == [("c1", "Arden")]


def test_jobs_read_catalog_tables(spark, awkward_folder):
    read_table(spark, awkward_folder, "allocation_rules").write.saveAsTable("history")
    ranked_df = rule_recency_rank(
        spark, CatalogSource("default", {"allocation_rules": "history"})
    )
    assert_same_rows(ranked_df, run_sql_definition(awkward_folder, "rule_recency_rank"))


def test_history_bucketed_by_location_avoids_shuffle_on_location(spark, awkward_folder):
    rules_df = read_table(spark, awkward_folder, "allocation_rules")
    rules_df.write.bucketBy(4, "location").saveAsTable("bucketed")
    current_df = current_rules(
        spark, CatalogSource("default", {"allocation_rules": "bucketed"})
    )
    assert get_physical_plan(current_df).count("Exchange hashpartitioning") == 1
    assert_same_rows(current_df, run_sql_definition(awkward_folder, "current_rules"))


def test_denylist_override_replaces_only_denylist_table(spark, awkward_folder):
    source = DenylistOverrideSource(
        awkward_folder, {"city": ["A ", "A "], "residence": ["A ", 'é"']}
    )
    denylist_df, cities_df = read_validated_tables(spark, source, "denylist", "cities")
    assert_same_rows(
        denylist_df, [("city", "A "), ("residence", "A "), ("residence", 'é"')]
    )
    assert_same_rows(cities_df, read_table(spark, awkward_folder, "cities"))
    assert read_table(
        spark, DenylistOverrideSource(awkward_folder, {}), "denylist"
    ).isEmpty()


def test_partitioned_jdbc_read_returns_all_rows_and_pushes_down_filters(
    spark, warehouse
):
    residences_df = read_table(spark, warehouse, "residences")
    assert residences_df.dtypes == [
        (f.name, f.dataType.simpleString()) for f in TABLE_SCHEMAS["residences"]
    ]
    assert (residences_df.rdd.getNumPartitions(), residences_df.count()) == (3, 6)
    assert "*EqualTo(BED_COUNT,2)" in get_physical_plan(
        residences_df.filter("bed_count = 2")
    )


@pytest.mark.parametrize("column", ["moment", "saved_on", "share", "same"])
def test_jdbc_read_partitions_on_timestamp_date_and_numeric_columns(
    spark, warehouse, column
):
    sql = "SELECT * FROM saves"
    partitioned_df = warehouse.read_query(
        spark, sql, warehouse.even_ranges(spark, sql, column, 7)
    )
    assert partitioned_df.rdd.getNumPartitions() > 1
    assert_same_rows(partitioned_df, warehouse.read_query(spark, sql))
    assert partitioned_df.filter("share > 30").count() == 1


def test_read_query_uses_lowercased_aliases_as_column_names(spark, warehouse):
    df = warehouse.read_query(
        spark, 'SELECT city_name AS "scc_Name", 1 AS "wp%" FROM cities;'
    )
    assert [row.asDict() for row in df.collect()] == [{"scc_name": "Arden", "wp%": 1}]
    assert (
        warehouse.even_ranges(spark, "SELECT * FROM homes WHERE 1 = 0", "bed_count", 2)
        is None
    )
