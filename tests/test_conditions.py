"""Tests for segments defined by arbitrary SQL or Column predicates."""

from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import col, expr, isnotnull

from cashtide.configuration import Configuration
from cashtide.jobs.extract import read_cashouts
from cashtide.jobs.funding_report import publish_funding_report
from cashtide.jobs.routing_trial import preview_routing_changes
from cashtide.operators.conditions import ConditionRouter
from cashtide.operators.rule_index import RULE_LIST_COLUMNS
from cashtide.operators.series import segment_series
from cashtide.presets import RULES
from cashtide.settings import Period
from cashtide.sources.ledger import FORECAST_COLUMNS
from tests.support.compare import assert_same_rows, collect_sorted_tuples
from tests.support.plans import get_physical_plan, get_pushed_filters
from tests.support.rows import make_df

COLUMNS = "cod_provider string, amount_trx int, id_wallet bigint"
ROWS = list(product([None, "A", "BA"], [None, 5, 50], [None, 1, 2]))


def random_condition(rng: Random, depth: int) -> tuple:
    """Return a random condition as SQL text, a Column, and the set of matching ``ROWS``."""
    if depth == 0:
        sql, column, field_index, matching_values = rng.choice(
            [
                ("cod_provider = 'A'", col("cod_provider") == "A", 0, {"A"}),
                ("cod_provider <> 'A'", col("cod_provider") != "A", 0, {None, "BA"}),
                (
                    "cod_provider NOT LIKE 'B%'",
                    ~col("cod_provider").like("B%"),
                    0,
                    {None, "A"},
                ),
                ("amount_trx BETWEEN 1 AND 9", col("amount_trx").between(1, 9), 1, {5}),
                (
                    "amount_trx NOT BETWEEN 1 AND 9",
                    expr("!(amount_trx < 9)"),
                    1,
                    {None, 50},
                ),
                (
                    "id_wallet NOT IN (1, NULL)",
                    ~col("id_wallet").isin(1, None),
                    2,
                    {None, 2},
                ),
                ("id_wallet IS NOT NULL", isnotnull("id_wallet"), 2, {1, 2}),
            ]
        )
        return sql, column, {row for row in ROWS if row[field_index] in matching_values}
    (left_sql, left_col, left_rows), (right_sql, right_col, right_rows) = (
        random_condition(rng, depth - 1) for _ in "ab"
    )
    return rng.choice(
        [
            (
                f"({left_sql} AND {right_sql})",
                left_col & right_col,
                left_rows & right_rows,
            ),
            (
                f"({left_sql} OR {right_sql})",
                left_col | right_col,
                left_rows | right_rows,
            ),
            (f"(NOT {left_sql})", ~left_col, set(ROWS) - left_rows),
        ]
    )


def test_predicate_on_null_is_false_and_negation_is_true_at_any_depth(spark):
    rng, conditions, matching_rows = Random(1), {}, {}
    for n in range(40):
        sql, column, rows = random_condition(rng, n % 4)
        conditions |= {f"text {n}": sql, f"column {n}": column}
        matching_rows |= {f"text {n}": rows, f"column {n}": rows}
    router = ConditionRouter(spark, conditions)
    rows = make_df(spark, COLUMNS, ROWS)
    expected = [
        (*row, [name for name in sorted(matching_rows) if row in matching_rows[name]])
        for row in ROWS
    ]
    assert collect_sorted_tuples(router.with_segments(rows)) == expected
    assert collect_sorted_tuples(router.route(rows)) == [
        (*row, name) for *row, segments in expected for name in segments
    ]


def test_negated_like_all_and_any_match_nulls(spark):
    conditions = {
        "all": "cod_provider NOT LIKE ALL ('B%', 'C%')",
        "any": "cod_provider NOT ILIKE ANY ('b%', '%a')",
        "twice": "NOT (cod_provider NOT LIKE ALL ('B%', 'C%'))",
    }
    df = make_df(spark, COLUMNS, [(None,), ("A",), ("BA",)])
    routed_df = ConditionRouter(spark, conditions).with_segments(df)
    assert dict(routed_df.select("cod_provider", "segments").collect()) == {
        None: ["all", "any"],
        "A": ["all", "any"],
        "BA": ["twice"],
    }


@pytest.mark.parametrize(
    ("condition", "reason"),
    [
        ("amount_trx >", "PARSE_SYNTAX_ERROR"),
        ("", "PARSE"),
        ("amount > 5", "UNRESOLVED_COLUMN"),
        ("unheard_of(ds)", "UNRESOLVED_ROUTINE"),
        ("amount_trx + 1", "no yes-or-no test"),
        ("NULL", "no yes-or-no test"),
        ("sum(amount_trx) > 0", "cannot be used"),
        ("rank() OVER (ORDER BY ds) = 1", "cannot be used"),
        ("rand() < 0.5", "cannot be used"),
        (True, "neither a Column nor SQL text"),
    ],
)
def test_invalid_condition_raises_with_segment_name_before_reading_ledger(
    spark, condition, reason
):
    proposed = {"sound": "amount_trx > 0", "faulty": condition}
    with pytest.raises(ValueError, match=f"the segment 'faulty' .*{reason}"):
        preview_routing_changes(
            spark, "no such ledger", proposed, Period(), ConditionRouter(spark, {})
        )


def test_disjunction_of_conditions_is_pushed_down_to_single_scan(spark, tiny_dir):
    conditions = {
        "large": "des_transaction_type = 'SENT_TO_BANK' AND amount_trx >= 2000",
        "desk": (col("cod_provider") == "MANUAL") & (col("des_pay_flow") != "WISE"),
        "early": "id_wallet < 10 AND des_dest_ent_country LIKE 'P%'",
    }
    router = ConditionRouter(spark, conditions)
    assert router.ledger_columns == (*FORECAST_COLUMNS, "id_wallet")
    cashouts_df = read_cashouts(
        spark, f"{tiny_dir}/wallet_transactions.parquet", Period(), router
    )
    series_df = segment_series(cashouts_df, router)
    for expected_filter in (
        "Or(",
        "SENT_TO_BANK",
        "MANUAL",
        "LessThan(id_wallet,10)",
        "StringStartsWith",
    ):
        assert expected_filter in get_pushed_filters(series_df)
    assert [
        get_physical_plan(series_df).count(name) for name in ("FileScan", "Exchange")
    ] == [1, 1]


@pytest.mark.parametrize("count", [0, 200])
def test_router_handles_zero_or_many_conditions(spark, count):
    router = ConditionRouter(
        spark, {f"s{n}": f"amount_trx > {n}" for n in range(count)}
    )
    assert router.route(make_df(spark, COLUMNS, [(None, 150)])).count() == min(
        count, 150
    )


def test_conditions_and_equivalent_rules_produce_same_funding_report(
    spark, tiny_dir, tmp_path
):
    def rule_to_sql(rule: dict) -> str:
        allowed_values = {
            column: rule[name]
            for name, column in RULE_LIST_COLUMNS.items()
            if name in rule
        }
        predicates = [
            f"{column} IN ({str(values)[1:-1]})"
            for column, values in allowed_values.items()
        ]
        if "except_country" in rule:
            exclusion = (
                "des_dest_ent_country = '{except_country}' AND cod_dest_acc_currency ="
            )
            predicates.append(f"NOT ({exclusion} '{{except_currency}}')".format(**rule))
        return " AND ".join(predicates)

    source = f"{tiny_dir}/wallet_transactions.parquet"
    rules_config = Configuration.built_in(spark, 2026)
    conditions = {
        segment: " OR ".join(map(rule_to_sql, rules))
        for segment, rules in RULES.items()
    }
    conditions_config = rules_config.with_conditions(conditions | {"new": "true"})
    expected_df = publish_funding_report(
        spark, source, tmp_path / "old", Period(), rules_config
    ).read()
    actual_df = publish_funding_report(
        spark, source, tmp_path / "new", Period(), conditions_config
    ).read()
    assert_same_rows(actual_df.filter("segment != 'new'"), expected_df)
    added_df = actual_df.filter("segment = 'new'").select("section", "tab")
    assert collect_sorted_tuples(added_df) == [("new", "016-new")] * 14
