"""Rule matching with a per-task inverted index, for rule tables too large to inline."""

import sys
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import from_arrow_type

from cashtide.sources.schemas import ROUTING_CODES

# Pickle this module by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps each allowlist column of a rule to the ledger column that it is checked against.
RULE_LIST_COLUMNS = {
    "providers": "cod_provider",
    "transaction_types": "des_transaction_type",
    "countries": "des_dest_ent_country",
    "pay_flows": "des_pay_flow",
    "currencies": "cod_dest_acc_currency",
}

_MATCH_CACHE_SIZE = 1 << 16


def match_rules_by_index(rules: pa.Table, label_col: str) -> Column:
    """Return the distinct ``label_col`` values of the rules that match a row, in ascending order.

    A ledger has few distinct code combinations, so each task caches its lookups.
    """
    result_type = pa.list_(rules.schema.field(label_col).type)

    def match(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_lookup = lru_cache(_MATCH_CACHE_SIZE)(
            _RuleIndex(rules.to_pylist(), label_col).matches
        )
        for batch in batches:
            first_indices, group_ids = _factorize_rows(batch)
            labels = [
                cached_lookup(**codes)
                for codes in batch.take(first_indices).to_pylist()
            ]
            yield pa.array(labels, result_type).take(group_ids)

    # Marked nondeterministic only to stop Spark from re-evaluating the UDF in a downstream filter.
    match_udf = arrow_udf(match, from_arrow_type(result_type)).asNondeterministic()
    return match_udf(struct(*ROUTING_CODES))


class _RuleIndex:
    """Inverted index from codes to rules. A match requires one hit per non-null allowlist."""

    def __init__(self, rules: list[dict], label_col: str):
        self._labels = [rule[label_col] for rule in rules]
        self._excepted = [
            (rule["except_country"], rule["except_currency"]) for rule in rules
        ]
        self._lists = [
            sum(rule[list_col] is not None for list_col in RULE_LIST_COLUMNS)
            for rule in rules
        ]
        self._untested = {
            idx: 0 for idx, n_lists in enumerate(self._lists) if not n_lists
        }
        self._allowing = defaultdict(list)
        for idx, rule in enumerate(rules):
            for list_col, code_col in RULE_LIST_COLUMNS.items():
                for value in set(rule[list_col] or ()) - {None}:
                    self._allowing[code_col, value].append(idx)

    def matches(self, **codes: str | None) -> list:
        hit_counts = Counter(self._untested)
        for key in codes.items():
            hit_counts.update(self._allowing.get(key, ()))
        allowed = (
            idx for idx, count in hit_counts.items() if count == self._lists[idx]
        )
        pair = codes["des_dest_ent_country"], codes["cod_dest_acc_currency"]
        matching = (
            idx for idx in allowed if None in pair or self._excepted[idx] != pair
        )
        return sorted({self._labels[idx] for idx in matching})


def _factorize_rows(batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the first row index of each distinct field combination, and each row's group ID."""
    group_ids = np.zeros(len(batch), np.int64)
    for field in batch.flatten():
        packed_keys = (
            group_ids << 32 | field.dictionary_encode("encode").indices.to_numpy()
        )
        group_ids = (
            pa.array(packed_keys)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
    return np.unique(group_ids, return_index=True)[1], group_ids
