"""Ledger table schemas and report column definitions."""

from collections.abc import Iterable
from itertools import chain

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


class SchemaMismatchError(ValueError):
    """Raised when stored data does not match its declared schema."""


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_ID = LongType()
_TEXT = StringType()
_DAY = DateType()
_TIME = TimestampNTZType()
_MONEY = DecimalType(19, 4)

_STATEMENT_VALUE_TYPES = {
    "sale_id": _ID,
    "vendor_ref": _ID,
    "statement_date_text": _TEXT,
    "total": _MONEY,
    "left_to_pay": _MONEY,
    "notes": _TEXT,
    "vendor_charges": _MONEY,
    "vendor_charges_vat": _MONEY,
}
STATEMENT_VALUE_COLUMNS = tuple(_STATEMENT_VALUE_TYPES)

SCHEMAS = {
    "auctions": _schema(sale_id=_ID, sale_no=_TEXT, sale_date=_DAY),
    "client_accounts": _schema(
        client_ref=_ID,
        company_name=_TEXT,
        title=_TEXT,
        first_name=_TEXT,
        surname=_TEXT,
        payee_name=_TEXT,
    ),
    "vendor_statements": _schema(statement_no=_ID, **_STATEMENT_VALUE_TYPES),
    "statement_payments": _schema(
        statement_no=_ID, pay_date=_DAY, pay_type=_TEXT, amount=_MONEY, entered_at=_TIME
    ),
    "statement_lines": _schema(statement_no=_ID, lot_no=_ID, hammer=_MONEY),
    "auction_lots": _schema(
        sale_id=_ID,
        lot_no=_ID,
        hammer_ex_vat=_MONEY,
        hammer_vat=_MONEY,
        commission_ex_vat=_MONEY,
        commission_vat=_MONEY,
        vat_id=_ID,
    ),
    "vat_rates": _schema(vat_id=_ID, vat_shown_separately=IntegerType()),
    "statement_edits": _schema(
        edit_id=_ID,
        edited_at=_TIME,
        is_deleted=BooleanType(),
        statement_no=_ID,
        **_STATEMENT_VALUE_TYPES,
    ),
    "report_routes": _schema(route_key=_TEXT, recipients=ArrayType(_TEXT)),
    "report_runs": _schema(run_id=_ID, run_date=_DAY),
}

LEDGER_TABLES = (
    "auctions",
    "client_accounts",
    "vendor_statements",
    "statement_payments",
    "statement_lines",
    "auction_lots",
    "vat_rates",
)

# Report columns in output order, mapped to their headings. "Amount" is the statement's stored total;
# "Total" is recomputed from its lots.
REPORT_HEADINGS = {
    "sale_no": "Sale Number",
    "sale_date": "Sale Date",
    "vendor_ref": "Vendor Ref",
    "account_name": "Account Name",
    "payee": "Payee",
    "statement_no": "Statement No.",
    "statement_date": "Statement Date",
    "amount": "Amount",
    "left_to_pay": "Left to Pay",
    "notes": "Statement Notes",
    "net_total": "Total",
    "pay_date": "Payment Date",
    "bank_transfer": "Bank Transfer",
}
REPORT_COLUMNS = tuple(REPORT_HEADINGS)
REPORT_HEADER = ",".join(REPORT_HEADINGS.values())
MONEY_COLUMNS = ("amount", "left_to_pay", "net_total", "bank_transfer")
PAYMENT_DAY_KEY = ("statement_no", "pay_date")
LOT_KEY = ("sale_id", "lot_no")

# Maps each ID column to the entity it identifies.
ID_COLUMN_ENTITIES = {
    "sale_id": "auction",
    "statement_no": "statement",
    "client_ref": "vendor",
    "vendor_ref": "vendor",
    "lot_no": "lot",
    "vat_id": "VAT rate",
}


def check_schema(
    table: str, actual_schema: StructType, expected_schema: StructType
) -> None:
    """Raise ``SchemaMismatchError`` if an expected column of ``table`` is missing or has the wrong type."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table}: {'; '.join(mismatches)}")


def resolve_source_schema(table: str, actual_schema: StructType) -> StructType:
    """Return the declared schema of ``table``, adjusted for supported differences in ``actual_schema``.

    Identifiers may be strings, such as lot ``12A``; payment dates may be timestamps, in which case payments at
    different times are grouped separately; and ``entered_at`` may be missing. The daily report supports all of these.
    """
    actual_types = {field.name.lower(): field.dataType for field in actual_schema}
    resolved_types = {field.name: field.dataType for field in SCHEMAS[table]}
    for name in resolved_types.keys() & actual_types.keys():
        if name in ID_COLUMN_ENTITIES and isinstance(actual_types[name], StringType):
            resolved_types[name] = _TEXT
        elif name == "pay_date" and isinstance(
            actual_types[name], TimestampNTZType | TimestampType
        ):
            resolved_types[name] = actual_types[name]
    if table == "statement_payments" and "entered_at" not in actual_types:
        del resolved_types["entered_at"]
    return _schema(**resolved_types)


def check_identifier_types(schemas: Iterable[StructType]) -> None:
    """Raise ``SchemaMismatchError`` if an entity's ID is a string in one table and numeric in another."""
    id_types = {}
    for field in chain.from_iterable(schemas):
        if (entity := ID_COLUMN_ENTITIES.get(field.name)) and id_types.setdefault(
            entity, field.dataType
        ) != field.dataType:
            raise SchemaMismatchError(
                f"Each {entity} is identified by text in one table and by a number in another"
            )
