"""Check that every plan matches its reference SQL, if it has any, and handles empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.hostile import generate_adversarial_tables
from tests.support import assert_matches_sql, write_data_folder
from topupflow.plans.catalog import PLANS
from topupflow.plans.expected import list_plans_with_sql

UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)
CASES = [
    *(
        (dataset, plan)
        for dataset in ("sample", "hostile")
        for plan in list_plans_with_sql()
    ),
    *(("empty", plan) for plan in PLANS),
]


def assert_scalable(df: DataFrame) -> None:
    assert not UNSCALABLE_OPERATORS.findall(
        df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.fixture(scope="module")
def inspected_writes():
    """Check the physical plan of every Parquet write, since jobs that write tables do most of their work there."""
    original_write = DataFrameWriter.parquet

    def inspect_and_write(writer: DataFrameWriter, path: str) -> None:
        assert_scalable(writer._df)
        original_write(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", inspect_and_write)
        yield


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, tmp_path_factory, inspected_writes):
    """Yield a future per selected case. Cases run concurrently because one small plan cannot saturate the cores."""
    data_dirs = {
        "sample": str(data_root / "sf0.01"),
        "hostile": write_data_folder(
            tmp_path_factory.mktemp("hostile"), **generate_adversarial_tables(seed=1)
        ),
        "empty": write_data_folder(tmp_path_factory.mktemp("empty")),
    }

    def compare(dataset: str, plan: str) -> None:
        result_df = PLANS[plan](spark, data_dirs[dataset])
        assert_scalable(result_df)
        if plan in list_plans_with_sql():
            assert_matches_sql(result_df, plan, data_dirs[dataset])
        else:
            assert result_df.collect() == []

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(compare, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_plan(comparisons, case):
    comparisons[case].result()
