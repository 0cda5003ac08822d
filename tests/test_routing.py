import pytest

from cashtide.operators import routing_audit
from cashtide.operators.routing import Router
from cashtide.plans.inputs import Inputs
from cashtide.presets import build_default_registry, build_default_rules
from cashtide.sources.schemas import ROUTING_CODES
from tests.support.compare import assert_same_rows, records, collect_sorted_tuples
from tests.support.rows import make_df, table

CODES = ", ".join(f"{code} string" for code in ROUTING_CODES)
BANK = "SENT_TO_BANK"
CRYPTO = "SENT_TO_CRYPTO"
CARD = "SENT_TO_EXTERNAL_CARD"

EXPECTED_SEGMENTS = {
    ("BAMBOO", "COLOMBIA", BANK, None, "COP"): ["bamboo_cobre_col_mex"],
    ("COBRE", "MEXICO", BANK, None, "MXN"): ["bamboo_cobre_col_mex"],
    ("BAMBOO", "BRAZIL", BANK, None, "BRL"): ["bamboo_brasil"],
    ("BAMBOO", "URUGUAY", BANK, None, "USD"): ["bamboo_peru_uru_usd"],
    ("BAMBOO", "PERU", BANK, None, "PYG"): ["bamboo_peru_local"],
    ("ZAMP", None, CRYPTO, None, "USD"): ["zamp"],
    ("BVNK", None, CRYPTO, None, "USD"): ["bvnk"],
    (None, "PANAMA", "SENT_TO_ZINLI", None, "USD"): ["zinli"],
    ("PAYONEER", "CHILE", "SENT_TO_PAYONEER", None, "USD"): ["payoneer"],
    ("PAYSEND", "COLOMBIA", CARD, None, "COP"): ["paysend"],
    ("ASTROPAY", "ARGENTINA", "SENT_TO_ASTROPAY", None, "ARS"): ["astropay_usd"],
    ("LOCAL_PAYMENTS", "PANAMA", BANK, None, "USD"): ["local_payment"],
    ("MANUAL", "GUATEMALA", BANK, "DLOCAL", "GTQ"): ["local_payment"],
    ("THUNES", "INDIA", BANK, None, "INR"): ["thunes"],
    ("MANUAL", "GUATEMALA", BANK, "THUNES", "GTQ"): ["local_payment", "thunes"],
    ("MANUAL", "PERU", BANK, "WISE", "PEN"): ["bamboo_peru_local", "wise"],
    ("DLOCAL", "GUATEMALA", BANK, None, "GTQ"): ["dlocal"],
    ("MANUAL", None, BANK, "DLOCAL", "GTQ"): ["dlocal"],
    ("MANUAL", "GUATEMALA", BANK, "DLOCAL", None): ["dlocal"],
    ("MANUAL", "COLOMBIA", BANK, "TRANSFERMATE", "COP"): ["transfermate"],
    ("MANUAL", "MEXICO", CARD, "THUNES", "MXN"): ["paysend", "thunes"],
    ("MANUAL", "COLOMBIA", CRYPTO, None, "USD"): [],
    ("BAMBOO", "URUGUAY", BANK, None, "UYU"): [],
    ("bamboo", "BRAZIL", BANK, None, "BRL"): [],
    (None, None, None, None, None): [],
}

ROUTING_STRATEGIES = {
    "inline": {},
    "indexed": {"inline_limit": 0},
    "joined": {"inline_limit": 0, "index_bytes": 0},
}

parametrize_routing_strategies = pytest.mark.parametrize(
    "limits", ROUTING_STRATEGIES.values(), ids=ROUTING_STRATEGIES
)


@parametrize_routing_strategies
def test_default_rules_assign_expected_segments(spark, limits):
    router = Router(build_default_rules(spark), **limits)
    routed_rows = collect_sorted_tuples(
        router.with_segments(make_df(spark, CODES, list(EXPECTED_SEGMENTS)))
    )
    assert {row[:-1]: row[-1] for row in routed_rows} == EXPECTED_SEGMENTS


def test_default_rules_and_registry_match_sample_tables(spark, sample_dir):
    inputs = Inputs(spark, sample_dir)
    assert_same_rows(
        build_default_rules(spark), inputs.router.rules.filter("rule_id <= 18")
    )
    assert_same_rows(
        build_default_registry(spark).drop("sheet_columns"),
        inputs.registry.filter("report_order <= 15").drop("sheet_columns"),
    )


@parametrize_routing_strategies
def test_wildcard_rule_matches_all_rows_except_its_exclusion(spark, limits):
    rule = {
        "rule_id": 1,
        "segment": "all",
        "except_country": "X",
        "except_currency": "Y",
    }
    router = Router(table(spark, "segment_rules", [rule]), **limits)
    df = make_df(
        spark,
        CODES,
        [(None, "X", None, None, currency) for currency in ("Y", "Z", None)],
    )
    routed_df = router.route(df).select("cod_dest_acc_currency", "segment")
    assert collect_sorted_tuples(routed_df) == [(None, "all"), ("Z", "all")]


@parametrize_routing_strategies
def test_many_rules_can_overlap_and_share_segments(spark, limits):
    rules = [
        {
            "rule_id": n,
            "segment": f"s{n % 70:02}",
            "providers": [str(n), str(n + 1), "any"],
        }
        for n in range(200)
    ]
    router = Router(table(spark, "segment_rules", rules), **limits)
    df = make_df(spark, CODES, [(provider,) for provider in ("63", "126", "any")])
    assert collect_sorted_tuples(
        router.with_segments(df).select("cod_provider", "segments")
    ) == [
        ("126", ["s55", "s56"]),
        ("63", ["s62", "s63"]),
        ("any", [f"s{n:02}" for n in range(70)]),
    ]


def test_empty_rule_table_routes_no_rows(spark):
    router = Router(table(spark, "segment_rules", []))
    df = make_df(spark, CODES, [("A", "B", "C", "D", "E")])
    assert router.route(df).isEmpty()
    assert records(router.with_rule_ids(df).select("rule_ids")) == [{"rule_ids": []}]


@pytest.mark.parametrize(
    "step",
    [
        lambda cashouts_df, router: router.route(cashouts_df),
        routing_audit.coverage_by_rule,
        routing_audit.unrouted_combinations,
        routing_audit.monthly_overlap,
    ],
)
def test_indexed_and_joined_strategies_match_inline_results(spark, odd_dir, step):
    inputs = Inputs(spark, odd_dir)
    inline_rows = records(step(inputs.cashouts, inputs.router))
    for strategy in ("indexed", "joined"):
        assert_same_rows(
            step(
                inputs.cashouts,
                Router(inputs.router.rules, **ROUTING_STRATEGIES[strategy]),
            ),
            inline_rows,
        )
