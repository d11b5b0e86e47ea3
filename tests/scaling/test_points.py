"""Deduplicating schedule points uses bounded memory per task."""

from __future__ import annotations

from chalkline.plans.markets import buyer_group_elasticity
from tests.support.compare import assert_matches_sql
from tests.support.tables import write_data_folder
from tests.support.traffic import calls_of, get_max_partition_rows, with_rows_per_task


def test_point_deduplication_bounds_partition_size(spark, tmp_path):
    buyer = {"market_id": 1, "participant_id": 1, "side": "demand"}
    points = [
        buyer | {"point_id": n, "income": n % 3, "price": 1 + n % 7, "quantity": n % 11}
        for n in range(2000)
    ]
    source = write_data_folder(tmp_path, {"schedule_points": points + points[:50]})
    with calls_of(spark, "distinct") as distinct_calls:
        elasticity_df = buyer_group_elasticity(with_rows_per_task(spark, 100), source)
    assert max(get_max_partition_rows(df) for (df,) in distinct_calls) < 200
    assert_matches_sql(elasticity_df, source, "buyer_group_elasticity")
