"""Single-field filters on an entity set. Each can be pushed down to the service or applied to landed records."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column

from stocklight.functions.codes import in_code_range
from stocklight.functions.dates import as_utc, timestamp_literal


def quote_odata_string(value: str) -> str:
    """Quote and escape ``value`` as an OData string literal."""
    return "'" + value.replace("'", "''") + "'"


@dataclass(frozen=True)
class InRange:
    """Matches records where ``low <= field < high``, using string comparison."""

    field: str
    low: str
    high: str

    def holds(self, value: Column) -> Column:
        return in_code_range(value, self.low, self.high)

    def odata_filter(self) -> str:
        return f"{self.field} ge {quote_odata_string(self.low)} and {self.field} lt {quote_odata_string(self.high)}"


@dataclass(frozen=True)
class OneOf:
    """Matches records where the field exactly equals one of ``values``."""

    field: str
    values: tuple[str, ...]

    def holds(self, value: Column) -> Column:
        return value.isin(list(self.values))

    def odata_filter(self) -> str:
        return (
            " or ".join(
                f"{self.field} eq {quote_odata_string(value)}" for value in self.values
            )
            or "false"
        )


@dataclass(frozen=True)
class ChangedAfter:
    """Matches records where the timestamp field is strictly after ``moment``."""

    field: str
    moment: datetime

    def holds(self, value: Column) -> Column:
        return value > timestamp_literal(self.moment)

    def odata_filter(self) -> str:
        return f"{self.field} gt datetime'{as_utc(self.moment).isoformat()}'"


Scope = InRange | OneOf | ChangedAfter
