"""Record layouts of the input feeds, shared by the text and Avro formats."""

import json
from dataclasses import dataclass
from enum import Enum, auto

from duebook.domain import BALANCE, CATEGORIES, DUE, PAID, SPEND, TIERS


class FieldType(Enum):
    """A field's logical type, which determines how it is validated and cast."""

    ID = auto()
    TEXT = auto()
    COUNT = auto()
    MONEY = auto()
    DATE = auto()
    MONTH = auto()


@dataclass(frozen=True)
class Field:
    """A field in a feed. A text field with ``symbols`` maps to an Avro enum."""

    name: str
    kind: FieldType
    symbols: tuple[str, ...] = ()

    @property
    def is_integer(self) -> bool:
        return self.kind in (FieldType.COUNT, FieldType.MONEY)

    @property
    def avro_type(self) -> str | dict:
        if self.symbols:
            return {"type": "enum", "name": self.name, "symbols": list(self.symbols)}
        return "int" if self.is_integer else "string"


@dataclass(frozen=True)
class Layout:
    """A feed's name, Avro record name and ordered fields."""

    feed: str
    record_name: str
    fields: tuple[Field, ...]

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def header(self) -> str:
        """The header line of the feed's CSV files."""
        return ", ".join(self.names)

    @property
    def delivered_schema(self) -> str:
        """The Spark schema of the raw feed, with dates as unparsed strings."""
        return ", ".join(
            f"{field.name} {'int' if field.is_integer else 'string'}"
            for field in self.fields
        )

    @property
    def avro_schema(self) -> str:
        """The Avro schema, with all fields non-nullable."""
        fields = [
            {"name": field.name, "type": field.avro_type} for field in self.fields
        ]
        return json.dumps(
            {"type": "record", "name": self.record_name, "fields": fields}
        )


_CUSTOMER = (
    Field("customer_id", FieldType.ID),
    Field("first_name", FieldType.TEXT),
    Field("last_name", FieldType.TEXT),
)

CUSTOMERS = Layout("customers", "Borrower", _CUSTOMER)

LOANS = Layout(
    "loans",
    "Loan",
    (
        *_CUSTOMER,
        Field("loan_id", FieldType.ID),
        Field("loan_category", FieldType.TEXT, CATEGORIES),
        Field("nr_of_months", FieldType.COUNT),
        Field(DUE, FieldType.MONEY),
        Field("due_date", FieldType.DATE),
        Field("payment_date", FieldType.DATE),
        Field(PAID, FieldType.MONEY),
    ),
)

SPENDING = Layout(
    "spend",
    "Customer",
    (
        *_CUSTOMER,
        Field("spend_rate", FieldType.TEXT, TIERS),
        Field("available_money_rate", FieldType.TEXT, TIERS),
        Field(SPEND, FieldType.MONEY),
        Field(BALANCE, FieldType.MONEY),
        Field("month", FieldType.MONTH),
    ),
)
