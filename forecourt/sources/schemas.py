"""Declared schemas and integrity specs of the network's tables.

A table's rules are plain data: its columns and types, the columns that must
hold a value, the longest text each column may hold, its primary key, its
natural unique keys, its foreign keys and the defaults of omitted columns.
The integrity checks and the load jobs read these specs, so one engine serves
all eight tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

DEC = T.DecimalType(10, 2)
TS = T.TimestampNTZType()

ADDRESS = [
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state_province", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("country", T.StringType()),
]


def _schema(*fields: T.StructField | list[T.StructField]) -> T.StructType:
    flat: list[T.StructField] = []
    for f in fields:
        flat.extend(f if isinstance(f, list) else [f])
    return T.StructType(flat)


def _f(name: str, dtype: T.DataType) -> T.StructField:
    return T.StructField(name, dtype)


STATION = _schema(
    _f("station_id", T.LongType()), _f("station_name", T.StringType()), ADDRESS,
    _f("phone", T.StringType()), _f("latitude", T.DecimalType(9, 6)), _f("longitude", T.DecimalType(9, 6)),
    _f("opening_time", T.StringType()), _f("closing_time", T.StringType()), _f("is_24hr", T.BooleanType()),
    _f("owner_id", T.IntegerType()), _f("created_at", TS), _f("updated_at", TS),
)

FUEL_TYPE = _schema(
    _f("fuel_type_id", T.LongType()), _f("fuel_name", T.StringType()), _f("description", T.StringType()),
    _f("is_active", T.BooleanType()), _f("created_at", TS),
)

FUEL_SUPPLIER = _schema(
    _f("supplier_id", T.LongType()), _f("supplier_name", T.StringType()), _f("contact_person", T.StringType()),
    _f("email", T.StringType()), _f("phone", T.StringType()), ADDRESS,
    _f("is_active", T.BooleanType()), _f("created_at", TS),
)

FUEL_CUSTOMER = _schema(
    _f("customer_id", T.LongType()), _f("first_name", T.StringType()), _f("last_name", T.StringType()),
    _f("email", T.StringType()), _f("phone", T.StringType()), ADDRESS,
    _f("registration_date", TS), _f("has_loyalty_card", T.BooleanType()), _f("is_active", T.BooleanType()),
)

EMPLOYEE = _schema(
    _f("employee_id", T.LongType()), _f("first_name", T.StringType()), _f("last_name", T.StringType()),
    _f("email", T.StringType()), _f("phone", T.StringType()), ADDRESS,
    _f("hire_date", T.DateType()), _f("termination_date", T.DateType()), _f("station_id", T.LongType()),
    _f("position", T.StringType()), _f("hourly_rate", DEC), _f("is_active", T.BooleanType()),
)

STATION_FUEL = _schema(
    _f("station_fuel_id", T.LongType()), _f("station_id", T.LongType()), _f("fuel_type_id", T.LongType()),
    _f("regular_price", DEC), _f("discounted_price", DEC), _f("current_quantity", T.IntegerType()),
    _f("capacity", T.IntegerType()), _f("is_available", T.BooleanType()), _f("last_updated", TS),
)

FUEL_DELIVERY = _schema(
    _f("delivery_id", T.LongType()), _f("station_id", T.LongType()), _f("supplier_id", T.LongType()),
    _f("fuel_type_id", T.LongType()), _f("delivery_date", TS), _f("quantity", DEC), _f("unit_price", DEC),
    _f("total_cost", DEC), _f("invoice_number", T.StringType()), _f("is_received", T.BooleanType()),
    _f("received_by", T.StringType()), _f("received_at", TS), _f("notes", T.StringType()),
)

FUEL_SALE = _schema(
    _f("sale_id", T.LongType()), _f("station_id", T.LongType()), _f("fuel_type_id", T.LongType()),
    _f("customer_id", T.LongType()), _f("employee_id", T.LongType()), _f("sale_datetime", TS),
    _f("quantity_sold", DEC), _f("unit_price", DEC), _f("total_amount", DEC),
    _f("payment_method", T.StringType()), _f("payment_reference", T.StringType()),
    _f("loyalty_discount_applied", T.BooleanType()),
)

SALE_REQUEST = _schema(
    _f("request_id", T.LongType()), _f("request_ts", TS), _f("ingested_at", TS),
    _f("station_name", T.StringType()), _f("fuel_name", T.StringType()), _f("customer_email", T.StringType()),
    _f("employee_email", T.StringType()), _f("quantity_sold", DEC), _f("unit_price", DEC),
    _f("payment_method", T.StringType()), _f("payment_reference", T.StringType()),
    _f("loyalty_discount_applied", T.BooleanType()),
)

COLUMN_UPDATE = _schema(
    _f("change_id", T.LongType()), _f("requested_at", TS), _f("table_name", T.StringType()),
    _f("key_column", T.StringType()), _f("key_value", T.StringType()), _f("column_name", T.StringType()),
    _f("new_value", T.StringType()),
)

# Longest text, in characters, of the address block shared by several tables.
ADDRESS_LIMITS = {"address": 200, "city": 100, "state_province": 50, "postal_code": 20, "country": 50}

# The payment codes a sale may carry; case and blanks matter.
PAYMENT_METHODS = ("CASH", "CARD", "LOYALTY_POINTS")

# Lowest hourly rate an employee may be paid.
MIN_HOURLY_RATE = "15.00"

# Deliveries must be dated strictly after this instant.
EARLIEST_DELIVERY = "2024-01-01 00:00:00"


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_key: str
    on_delete: str = "restrict"


@dataclass(frozen=True)
class TableSpec:
    """Everything the checks and loads need to know about one table."""

    name: str
    schema: T.StructType
    key: str
    required: tuple[str, ...]
    text_limits: dict[str, int]
    unique_keys: tuple[tuple[str, ...], ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    # Defaults of omitted columns: a literal, or "now" for the load time.
    defaults: dict[str, object] = field(default_factory=dict)
    # Derived columns and their longest text, checked after derivation.
    derived_limits: dict[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _all_but(schema: T.StructType, *optional: str) -> tuple[str, ...]:
    return tuple(f.name for f in schema.fields if f.name not in optional)


SPECS: dict[str, TableSpec] = {
    "station": TableSpec(
        name="station", schema=STATION, key="station_id",
        required=_all_but(STATION, "is_24hr", "created_at", "updated_at"),
        text_limits={"station_name": 100, **ADDRESS_LIMITS, "phone": 15},
        defaults={"is_24hr": False, "created_at": "now", "updated_at": "now"},
        derived_limits={"full_address": 400},
    ),
    "fuel_type": TableSpec(
        name="fuel_type", schema=FUEL_TYPE, key="fuel_type_id",
        required=("fuel_type_id", "fuel_name"),
        text_limits={"fuel_name": 50, "description": 255},
        unique_keys=(("fuel_name",),),
        defaults={"is_active": True, "created_at": "now"},
    ),
    "fuel_supplier": TableSpec(
        name="fuel_supplier", schema=FUEL_SUPPLIER, key="supplier_id",
        required=_all_but(FUEL_SUPPLIER, "is_active", "created_at"),
        text_limits={"supplier_name": 100, "contact_person": 100, "email": 100, "phone": 15, **ADDRESS_LIMITS},
        unique_keys=(("supplier_name",),),
        defaults={"is_active": True, "created_at": "now"},
    ),
    "fuel_customer": TableSpec(
        name="fuel_customer", schema=FUEL_CUSTOMER, key="customer_id",
        required=("customer_id", "first_name", "last_name", "email", "phone"),
        text_limits={"first_name": 100, "last_name": 100, "email": 100, "phone": 15, **ADDRESS_LIMITS},
        unique_keys=(("email",),),
        defaults={"registration_date": "now", "has_loyalty_card": False, "is_active": True},
        derived_limits={"full_name": 201},
    ),
    "employee": TableSpec(
        name="employee", schema=EMPLOYEE, key="employee_id",
        required=_all_but(EMPLOYEE, "termination_date", "is_active"),
        text_limits={"first_name": 100, "last_name": 100, "email": 100, "phone": 15, **ADDRESS_LIMITS,
                     "position": 50},
        unique_keys=(("email",),),
        foreign_keys=(ForeignKey("station_id", "station", "station_id"),),
        defaults={"is_active": True},
    ),
    "station_fuel": TableSpec(
        name="station_fuel", schema=STATION_FUEL, key="station_fuel_id",
        required=("station_fuel_id", "station_id", "fuel_type_id", "regular_price", "current_quantity", "capacity"),
        text_limits={},
        unique_keys=(("station_id", "fuel_type_id"),),
        foreign_keys=(
            ForeignKey("station_id", "station", "station_id", on_delete="cascade"),
            ForeignKey("fuel_type_id", "fuel_type", "fuel_type_id"),
        ),
        defaults={"current_quantity": 0, "is_available": True, "last_updated": "now"},
    ),
    "fuel_delivery": TableSpec(
        name="fuel_delivery", schema=FUEL_DELIVERY, key="delivery_id",
        required=_all_but(FUEL_DELIVERY, "is_received", "received_by", "received_at", "notes"),
        text_limits={"invoice_number": 100, "received_by": 100, "notes": 255},
        unique_keys=(("invoice_number",),),
        foreign_keys=(
            ForeignKey("station_id", "station", "station_id"),
            ForeignKey("supplier_id", "fuel_supplier", "supplier_id"),
            ForeignKey("fuel_type_id", "fuel_type", "fuel_type_id"),
        ),
        defaults={"is_received": False},
    ),
    "fuel_sale": TableSpec(
        name="fuel_sale", schema=FUEL_SALE, key="sale_id",
        required=_all_but(FUEL_SALE, "customer_id", "payment_reference", "loyalty_discount_applied"),
        text_limits={"payment_method": 50, "payment_reference": 100},
        foreign_keys=(
            ForeignKey("station_id", "station", "station_id"),
            ForeignKey("fuel_type_id", "fuel_type", "fuel_type_id"),
            ForeignKey("customer_id", "fuel_customer", "customer_id", on_delete="set_null"),
            ForeignKey("employee_id", "employee", "employee_id"),
        ),
        defaults={"sale_datetime": "now", "loyalty_discount_applied": False},
    ),
}

# The eight tables of the network, parents before children.
NETWORK_TABLES = ("station", "fuel_type", "fuel_supplier", "fuel_customer", "employee", "station_fuel",
                  "fuel_delivery", "fuel_sale")

RAW_SCHEMAS: dict[str, T.StructType] = {
    **{name: spec.schema for name, spec in SPECS.items()},
    "sale_request": SALE_REQUEST,
    "column_update": COLUMN_UPDATE,
}

# Columns computed from others; never stored in raw feeds and never updated directly.
DERIVED_COLUMNS = {"station": ("full_address",), "fuel_customer": ("full_name",),
                   "station_fuel": ("available_percentage",)}


def ddl(schema: T.StructType) -> str:
    """A schema as a DDL column list, for readers that take a schema string."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
