"""Test that surrogate key lookups do not shuffle facts, or do so once if a dimension is too large to broadcast."""

import pytest
from pyspark.sql import functions as F

from beatledger.datasets import CRIMES, SEARCHES
from beatledger.gold import star
from beatledger.silver.store import merge
from beatledger.sources import tables
from tests.comparison import collect_sorted_rows
from tests.samples import create_table_df, search
from tests.volumes import generate_large_crime_records, shuffling_at_most


@pytest.mark.parametrize(
    "setting, times", [({}, 0.2), ({"MAX_BROADCAST_MEMBERS": 5}, 1.3)], ids=str
)
def test_facts_resolve_street_keys_with_at_most_one_shuffle(
    spark, lake, monkeypatch, setting, times
):
    monkeypatch.setattr(tables, "ROWS_PER_SHARD", 100)
    for name, value in setting.items():
        monkeypatch.setattr(star, name, value)
    location = F.col("location").withField("street.name", F.expr("string(id % 20)"))
    crimes_df = generate_large_crime_records(spark).withColumns(
        {"location": location, "month": F.expr("if(id % 3 = 0, NULL, month)")}
    )
    silver_df = merge(lake, CRIMES, crimes_df).read()
    merge(lake, SEARCHES, create_table_df(spark, "stop_searches", [search()]))
    with shuffling_at_most(spark, times):
        star.load_star(lake)

    facts_df, streets_df = (
        spark.table(lake.database.table_name(name))
        for name in ("gold_fact_crimes", "gold_dim_street")
    )
    joined_df = facts_df.join(
        streets_df, F.col("street_key") == F.col("member_key"), "left"
    )
    assert collect_sorted_rows(
        joined_df, "id", "year", "member"
    ) == collect_sorted_rows(silver_df, "id", "year", "street_name")
