"""Slicing the survey by respondent attributes.

A filter specification is a list of clauses ``(column, values)``; a row matches when,
for every clause, its value in that column equals one of the clause's values exactly.
No clauses match every row, a clause with no values matches none, and null matches
nothing. Single specifications become pushed-down predicates; a whole table of
requests is answered in one job by joining its clause values to the unpivoted
attribute columns, so the survey is scanned once however many requests there are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from themeweave.functions.request_body import parsed_request
from themeweave.sources.survey import SURVEY_COLUMNS

Clause = tuple[str, list]


def clause_predicate(column: str, values) -> Column:
    """Exact text equality with one of ``values``; an empty list matches nothing."""
    if not isinstance(values, (list, tuple)):
        values = [values]
    texts = [None if v is None else str(v) for v in values]
    texts = [t for t in texts if t is not None]
    if not texts:
        return F.lit(False)
    return F.col(column).isin(texts)


def spec_predicate(clauses: list[Clause]) -> Column:
    return reduce(lambda a, b: a & b, [clause_predicate(c, v) for c, v in clauses], F.lit(True))


def filter_equals(survey: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly (case, spaces and Unicode count)."""
    return survey.where(F.col(column) == F.lit(value))


def filter_in(survey: DataFrame, column: str, values: list[str]) -> DataFrame:
    """Rows whose ``column`` is one of ``values`` exactly."""
    return survey.where(clause_predicate(column, values))


def apply_filters(survey: DataFrame, spec: list[dict]) -> DataFrame:
    """Rows matching every entry of every filter object of ``spec``."""
    clauses = [(column, value) for item in spec for column, value in item.items()]
    unknown = [c for c, _ in clauses if c not in survey.columns]
    if unknown:
        raise ValueError(f"unknown survey columns in filter: {unknown}")
    return survey.where(spec_predicate(clauses))


def parse_request_filters(requests: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per distinct request: question, validated clause list and filter status."""
    unique = requests.dropDuplicates(["request_id"])
    parsed = unique.select("request_id", parsed_request(F.col("body"), columns or SURVEY_COLUMNS).alias("p"))
    return parsed.select(
        "request_id",
        F.col("p.question").alias("question"),
        F.col("p.filters").alias("filters"),
        F.col("p.filter_status").alias("filter_status"),
    )


def request_specs(parsed: DataFrame) -> DataFrame:
    """``request_id, spec_id, filters`` for the requests whose filters are valid.

    Requests with equal clause lists share one ``spec_id`` (a compact number), so each
    distinct list is sliced and clustered once.
    """
    valid = parsed.where(F.col("filter_status") == "ok").select(
        "request_id", "filters", F.to_json("filters").alias("spec_text")
    )
    distinct = valid.groupBy("spec_text").agg(F.first("filters").alias("filters"))
    numbered = distinct.select("spec_text", F.monotonically_increasing_id().alias("spec_id")).checkpoint()
    return valid.join(numbered, "spec_text").select("request_id", "spec_id", "filters")


def clause_values(specs: DataFrame) -> DataFrame:
    """``spec_id, n_clauses, clause_no, column, value`` for every distinct value that a clause
    of a spec (``spec_id, filters``) allows; clauses count from 0."""
    sized = specs.select("spec_id", F.size("filters").alias("n_clauses"), "filters")
    clauses = sized.select("spec_id", "n_clauses", F.posexplode("filters").alias("clause_no", "clause"))
    return clauses.select(
        "spec_id",
        "n_clauses",
        "clause_no",
        F.col("clause.column").alias("column"),
        F.explode(F.array_distinct("clause.values")).alias("value"),
    ).where(F.col("value").isNotNull())


def slice_specs(survey: DataFrame, specs: DataFrame, key: str = "row_id", within: str | None = None) -> DataFrame:
    """``(spec_id, row_id)`` for every distinct spec and every survey row matching it.

    Clause values are exploded to ``(spec_id, clause_no, column, value)`` and equi-joined
    to the survey unpivoted over just the columns that clauses name. Values are unique
    within a clause and a row has one value per column, so a row hits a clause at most
    once and matches the spec when its hit count equals the clause count (one partial
    aggregate). The clause side is small and is broadcast by adaptive execution when
    its measured size allows.

    With ``within``, a column of both tables, a spec is only matched with the rows that have
    the same value there; it may be listed with several.
    """
    part = [within] if within else []
    distinct = specs.select("spec_id", "filters").dropDuplicates(["spec_id"])
    values = clause_values(distinct)
    if within:
        values = values.join(specs.select("spec_id", within).distinct(), "spec_id")

    # Clause columns are checked against the survey's column names, so this list is
    # bounded by the schema width.
    used = sorted(r["column"] for r in values.select("column").distinct().collect())
    used = [c for c in used if c in survey.columns]
    parts = []
    if used:
        cells = survey.select(
            key,
            *part,
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in used])
            ).alias("cell"),
        ).select(key, *part, "cell.column", "cell.value").where(F.col("value").isNotNull())
        hits = cells.join(values, [*part, "column", "value"])
        matched = (
            hits.groupBy("spec_id", "n_clauses", key)
            .agg(F.count(F.lit(1)).alias("hits"))
            .where(F.col("hits") == F.col("n_clauses"))
            .select("spec_id", key)
        )
        parts.append(matched)
    # All empty clause lists share one spec, so at most one id comes back here.
    empty = [r["spec_id"] for r in distinct.where(F.size("filters") == 0).select("spec_id").collect()]
    for spec_id in empty:
        rows = survey
        if within:
            rows = survey.join(specs.where(F.col("spec_id") == spec_id).select(within).distinct(), within, "left_semi")
        parts.append(rows.select(F.lit(spec_id).cast("bigint").alias("spec_id"), key))
    if not parts:
        return survey.sparkSession.createDataFrame([], f"spec_id bigint, {key} bigint")
    return reduce(DataFrame.unionByName, parts)
