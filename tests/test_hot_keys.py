"""Tests for skewed lookup joins where one key accounts for a third of the rows."""

import pytest
from pyspark.sql import functions as F

from reviewloom.operators import joins
from tests.comparing import collect_sorted_rows


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_spreads_hot_key_across_partitions_without_aqe(
    spark, monkeypatch, how
):
    monkeypatch.setattr(joins, "ROWS_PER_LOOKUP", 20)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "12")
    skewed_df = session.range(3_000).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id, 1)) AS user"
    )
    lookup_df = session.range(2_900).selectExpr("id AS user", "string(id) AS name")

    joined_df = joins.join_lookup_tables(skewed_df, {"user": lookup_df}, how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "user", how)
    )
    partition_sizes = joined_df.groupBy(F.spark_partition_id()).count()
    assert max(size for (size,) in collect_sorted_rows(partition_sizes, "count")) < 500
