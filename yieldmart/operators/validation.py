"""Rule-based casting and validation that flags invalid rows instead of failing the job."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from yieldmart.functions.parsing import try_cast_number, parse_local_timestamp


@dataclass(frozen=True)
class Rule:
    """The target type and constraints for a raw string column.

    Attributes:
        field: The source field name, used in reports.
        column: The column that holds the raw string and, after casting, the typed value.
        kind: The target Spark data type.
        max_length: The maximum string length in characters.
        default: The fill value for missing data. If unset, the field is required.
    """

    field: str
    column: str
    kind: str = "string"
    max_length: int | None = None
    default: int | None = None

    def conversion(self) -> str:
        """Build SQL that casts the value, giving null if missing, malformed or out of range."""
        if self.kind == "string":
            return self.column
        if self.kind == "timestamp_ntz":
            return parse_local_timestamp(self.column)
        return try_cast_number(self.column, self.kind)

    def violation(self, typed_col: str) -> str:
        """Build SQL that evaluates to 'too_long', 'out_of_range' or 'missing', or null if valid."""
        checks = {}
        if self.max_length is not None:
            checks["too_long"] = f"length({self.column}) > {self.max_length}"
        if self.kind not in ("string", "timestamp_ntz"):
            is_number = f"try_cast({self.column} as double) is not null"
            checks["out_of_range"] = f"{typed_col} is null and {is_number}"
        if self.default is None:
            checks["missing"] = f"{typed_col} is null"
        cases = " ".join(
            f"when {check} then '{reason}'" for reason, check in checks.items()
        )
        return f"case {cases} end"

    def filled(self, typed_col: str) -> str:
        """Build SQL that fills nulls in ``typed_col`` with the default, if one is set."""
        if self.default is None:
            return typed_col
        return f"coalesce({typed_col}, cast({self.default} as {self.kind}))"


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Cast each rule's column and flag the rows that violate any rule.

    For a row flagged ``broken``, ``reasons`` maps each field to its violation and ``record`` holds
    the raw values. Split the result with ``get_valid_rows`` and ``get_invalid_rows``.
    """
    typed_cols = {rule: f"typed_{rule.column}" for rule in rules}
    fields = ", ".join(f"'{rule.field}'" for rule in rules)
    violations = ", ".join(rule.violation(name) for rule, name in typed_cols.items())
    raw_cols = df.columns
    cast_exprs = [f"{rule.conversion()} as {name}" for rule, name in typed_cols.items()]
    if any(rule.kind != "string" for rule in rules):
        # Wrap the casts in a generator so the optimizer does not duplicate them in every check.
        cast_exprs = [f"inline(array(struct({', '.join(cast_exprs)})))"]
    typed_df = df.selectExpr("*", *cast_exprs)
    return typed_df.selectExpr(
        "*", f"coalesce({violations}) is not null as broken"
    ).selectExpr(
        *(name for name in raw_cols if name not in {rule.column for rule in rules}),
        *(f"{rule.filled(name)} as {rule.column}" for rule, name in typed_cols.items()),
        "broken",
        f"if(broken, map_from_arrays(array({fields}), array({violations})), null) as reasons",
        f"if(broken, struct({', '.join(raw_cols)}), null) as record",
    )


def get_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the typed rows that pass every rule."""
    return validated_df.filter("not broken").selectExpr(
        "* except (broken, reasons, record)"
    )


def get_invalid_rows(validated_df: DataFrame) -> DataFrame:
    """Return invalid rows, with only the failed fields in ``reasons`` and ``record`` as JSON."""
    return validated_df.filter("broken").selectExpr(
        "* except (broken, reasons, record)",
        "map_filter(reasons, (field, reason) -> reason is not null) as reasons",
        "to_json(record) as record",
    )
