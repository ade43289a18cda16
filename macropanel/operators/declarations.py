"""Data contracts for models: schema, not-null and unique key checks."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class AuditResult:
    """The result of validating a model against its contract."""

    schema_errors: int
    null_rows: int
    duplicate_keys: int
    row_count: int

    @property
    def complies(self) -> bool:
        """Whether the model passed all checks and can be published."""
        return not (self.schema_errors or self.null_rows or self.duplicate_keys)


@dataclass(frozen=True)
class Declaration:
    """A model's expected schema, non-nullable columns and unique key."""

    schema: str | None = None
    required: Sequence[str] = ()
    key: Sequence[str] = ()

    def mismatched_columns(self, df: DataFrame) -> list[str]:
        """Return the columns that are missing, unexpected or of the wrong type."""
        if self.schema is None:
            return []
        expected = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(self.schema)
        }
        actual = dict(df.dtypes)
        return [
            name for name in expected | actual if expected.get(name) != actual.get(name)
        ]

    def audit(self, df: DataFrame) -> AuditResult:
        """Count each type of violation in one pass over the required and key columns.

        A missing column counts as a schema error and is excluded from the other checks.
        """
        columns = set(df.columns)
        has_null = (
            " OR ".join(
                f"`{name}` IS NULL" for name in self.required if name in columns
            )
            or "false"
        )
        key_cols = list(self.key) if columns.issuperset(self.key) else []
        has_key = " AND ".join(f"`{name}` IS NOT NULL" for name in key_cols) or "false"
        key_counts = df.groupBy(*key_cols).agg(
            F.count("*").alias("_rows"), F.expr(f"count_if({has_null}) AS _nulls")
        )
        totals = key_counts.agg(
            F.sum("_nulls"),
            F.expr(f"count_if({has_key} AND _rows > 1)"),
            F.sum("_rows"),
        ).first()
        return AuditResult(
            len(self.mismatched_columns(df)), *(count or 0 for count in totals)
        )
