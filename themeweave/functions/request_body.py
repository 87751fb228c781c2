"""Parsing a request body into its question and filter clauses.

Clause order follows the order of objects and of keys inside each object as written,
which a JVM variant would not keep (it sorts object keys), so this small per-row helper
uses Python's JSON reader inside an Arrow-batched UDF.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

CLAUSE_TYPE = T.StructType(
    [
        T.StructField("column", T.StringType()),
        T.StructField("values", T.ArrayType(T.StringType())),
    ]
)
PARSED_TYPE = T.StructType(
    [
        T.StructField("question", T.StringType()),
        T.StructField("filters", T.ArrayType(CLAUSE_TYPE)),
        T.StructField("filter_status", T.StringType()),
    ]
)


class _NumberText(str):
    """A JSON number kept as the text it was written with."""


def _reject_constant(name: str):
    raise ValueError(f"not strict JSON: {name}")


def _load_strict(body: str):
    return json.loads(
        body,
        parse_int=_NumberText,
        parse_float=_NumberText,
        parse_constant=_reject_constant,
    )


def _value_text(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, _NumberText):
        return str(value)
    if isinstance(value, str):
        return _whole_characters(value)
    raise TypeError("list or object in a filter value")


def _whole_characters(text: str) -> str:
    """``text`` with each unpaired surrogate, which JSON allows, as a replacement sign."""
    return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def parse_body(body, columns: frozenset[str]) -> tuple:
    """``(question, clauses, filter_status)`` for one body; see ``parsed_request``."""
    if body is None:
        return None, None, "invalid_request"
    try:
        doc = _load_strict(body)
    except (ValueError, RecursionError):
        return None, None, "invalid_request"
    if not isinstance(doc, dict):
        return None, None, "invalid_request"
    query = doc.get("query")
    question = _whole_characters(query) if isinstance(query, str) and not isinstance(query, _NumberText) else None
    spec = doc.get("filters")
    if spec is None:
        spec = []
    elif isinstance(spec, dict):
        spec = [spec]
    if not isinstance(spec, list):
        return question, None, "invalid_filter"
    clauses = []
    for item in spec:
        if not isinstance(item, dict):
            return question, None, "invalid_filter"
        for column, value in item.items():
            if column not in columns:
                return question, None, "invalid_filter"
            values = value if isinstance(value, list) else [value]
            try:
                texts = [_value_text(v) for v in values]
            except TypeError:
                return question, None, "invalid_filter"
            clauses.append({"column": column, "values": texts})
    return question, clauses, "ok"


def parsed_request(body_col, columns: list[str]):
    """Column of ``struct<question, filters, filter_status>`` parsed from a body.

    ``filter_status`` is ``invalid_request`` unless the body is one strict JSON object,
    ``invalid_filter`` when the filters are malformed or name an unknown column, else
    ``ok``. Missing or null filters are an empty list; a bare object is a one-item list.
    """
    known = frozenset(columns)

    @F.pandas_udf(PARSED_TYPE)
    def parse(bodies: pd.Series) -> pd.DataFrame:
        rows = [parse_body(b, known) for b in bodies]
        return pd.DataFrame(rows, columns=["question", "filters", "filter_status"])

    return parse(body_col)
