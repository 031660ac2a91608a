import re

import pytest

from tests.llm.support import get_physical_plan


@pytest.fixture(scope="session")
def sample(sample_root):
    return str(sample_root / "sf0.001")


@pytest.fixture
def assert_native(monkeypatch, spark):
    """Assert that the plans of a result and its intermediate checkpoints and writes use only native operators.

    Python UDFs, Cartesian products and nested loop joins all fail the check.
    """
    plans = []
    empty_df = spark.range(0)
    original_checkpoint = type(empty_df).checkpoint
    original_parquet = type(empty_df.write).parquet

    def checkpoint_spy(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    def parquet_spy(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(type(empty_df), "checkpoint", checkpoint_spy)
    monkeypatch.setattr(type(empty_df.write), "parquet", parquet_spy)

    def check_plans(result_df):
        assert not re.search(
            "Python|Pandas|Arrow|Cartesian|NestedLoop",
            " ".join([*plans, get_physical_plan(result_df)]),
        )

    return check_plans
