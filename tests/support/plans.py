"""Helpers for inspecting physical plans, including those of a job's writes and checkpoints."""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

import pytest
from pyspark.sql import DataFrame, SparkSession

_RECORDING_CONFIG_KEY = "spark.cashtide.test.recording"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_pushed_filters(df: DataFrame) -> str:
    """Return the filters pushed down to the first scan."""
    scan = df._jdf.queryExecution().sparkPlan().collectLeaves().head()
    return scan.metadata().apply("PushedFilters")


def get_output_row_counts(df: DataFrame, operator: str) -> list[int]:
    """Return the output row count of each plan node whose name contains ``operator``.

    Call ``df.collect()`` first to populate the metrics.
    """
    counts = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        name, children = node.nodeName(), node.children()
        if operator in name:
            counts.append(node.metrics().apply("numOutputRows").value())
        if name == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [children.apply(n) for n in range(children.size())]
    return counts


def find_column_scans(column: str, plans: list[str]) -> list[str]:
    return re.findall(rf"FileScan \w+ \[[^]]*\b{column}#.*", "\n".join(plans))


@contextmanager
def recorded_plans(
    spark: SparkSession,
) -> Iterator[Callable[[], tuple[SparkSession, list[str]]]]:
    """Yield a factory that returns a new session and a list recording its write and checkpoint plans."""
    df_class = type(spark.range(0))
    plans_by_session = {}

    def create_session() -> tuple[SparkSession, list[str]]:
        session = spark.newSession()
        session_id = uuid4().hex
        session.conf.set(_RECORDING_CONFIG_KEY, session_id)
        session.conf.set("spark.sql.maxMetadataStringLength", 2000)
        return session, plans_by_session.setdefault(session_id, [])

    def with_plan_recording(method: Callable) -> Callable:
        def wrapper(df: DataFrame):
            session_id = df.sparkSession.conf.get(_RECORDING_CONFIG_KEY, None)
            plans_by_session.get(session_id, []).append(get_physical_plan(df))
            return method(df)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class, "write", property(with_plan_recording(df_class.write.fget))
        )
        patch.setattr(df_class, "checkpoint", with_plan_recording(df_class.checkpoint))
        yield create_session
