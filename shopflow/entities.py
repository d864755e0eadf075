"""The four entity definitions: one place for schema, key, families and labels.

Every other form of an entity (typed feed schema, wire schema for messages,
positional CSV layout, column families of the keyed table, display labels)
is derived from these definitions. ``from_wire_schemas`` builds the same
definitions from a wire-schema table, so deployments can ship the schemas as
data.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import types as T


@dataclass(frozen=True)
class Field:
    name: str
    wire_type: str            # "double" or "string", as sent on the wire
    family: str | None        # column family in the keyed table; None for the row key
    label: str                # display label in reports
    nullable: bool = False
    default: str | None = None


@dataclass(frozen=True)
class Entity:
    name: str                 # entity and topic name
    key: str                  # row key field
    fields: tuple[Field, ...]
    feed_types: dict = field(default_factory=dict, hash=False, compare=False)
    click_defaults: tuple = ()
    numeric_key: bool = False  # the row key is an integral number (stored as bigint)

    @property
    def schema_name(self) -> str:
        return f"{self.name}_schema"

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def width(self) -> int:
        return len(self.fields)

    @property
    def key_position(self) -> int:
        return self.names.index(self.key)

    @property
    def value_fields(self) -> list[Field]:
        return [f for f in self.fields if f.name != self.key]

    def families(self) -> dict[str, list[str]]:
        """Family name -> field names, both in schema position order."""
        out: dict[str, list[str]] = {}
        for f in self.fields:
            if f.family is not None and f.name != self.key:
                out.setdefault(f.family, []).append(f.name)
        return out

    def family_of(self, name: str) -> str | None:
        return next(f.family for f in self.fields if f.name == name)

    def wire_schema(self) -> T.StructType:
        """Schema of a decoded wire record: doubles and strings."""
        return T.StructType([
            T.StructField(f.name, T.DoubleType() if f.wire_type == "double" else T.StringType(), True)
            for f in self.fields
        ])

    def avro_schema_json(self) -> str:
        """The wire record schema as an Avro schema document."""
        fields = []
        for f in self.fields:
            t = f.wire_type if not f.nullable else ["null", f.wire_type]
            field = {"name": f.name, "type": t}
            if f.default is not None:
                field["default"] = f.default
            fields.append(field)
        return json.dumps({"type": "record", "name": self.schema_name, "fields": fields})

    def text_schema(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, T.StringType(), True) for f in self.fields])

    def feed_type(self, name: str) -> T.DataType:
        """Type of a column in the typed feed of this entity."""
        if name in self.feed_types:
            return self.feed_types[name]
        f = next(f for f in self.fields if f.name == name)
        return T.DoubleType() if f.wire_type == "double" else T.StringType()

    def feed_schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, self.feed_type(n), True) for n in self.names])


def _f(name, wire, family, label, nullable=False, default=None):
    return Field(name, wire, family, label, nullable, default)


# Wire fields of each entity in schema position order, with their wire type,
# column family in the keyed table and display label.
CUSTOMER = Entity(
    name="customer", key="customer_id",
    fields=(
        _f("customer_id", "double", None, "Customer Id"),
        _f("first_name", "string", "personal_info", "First Name"),
        _f("last_name", "string", "personal_info", "Last Name"),
        _f("username", "string", "personal_info", "Username"),
        _f("email", "string", "personal_info", "Email"),
        _f("gender", "string", "personal_info", "Gender"),
        _f("birthdate", "string", "personal_info", "Birthdate"),
        _f("device_type", "string", "personal_info", "Device Type"),
        _f("device_id", "string", "personal_info", "Device Id"),
        _f("device_version", "string", "personal_info", "Device Version"),
        _f("home_location_lat", "double", "device_info", "Home Location Lat"),
        _f("home_location_long", "double", "device_info", "Home Location Long"),
        _f("home_location", "string", "device_info", "Home Location"),
        _f("home_country", "string", "location_info", "Home Country"),
        _f("first_join_date", "string", "location_info", "First Join Date"),
    ),
    feed_types={"customer_id": T.LongType()},
    numeric_key=True,
)

PRODUCT = Entity(
    name="product", key="id",
    fields=(
        _f("id", "double", None, "Id"),
        _f("gender", "string", "product_details", "Gender"),
        _f("masterCategory", "string", "product_details", "Master Category"),
        _f("subCategory", "string", "product_details", "Sub Category"),
        _f("articleType", "string", "product_details", "Article Type"),
        _f("baseColour", "string", "product_details", "Base Colour"),
        _f("season", "string", "metadata", "Season"),
        _f("year", "double", "metadata", "Year"),
        _f("usage", "string", "metadata", "Usage"),
        _f("productDisplayName", "string", "product_info", "Product Display Name"),
    ),
    feed_types={"id": T.LongType(), "year": T.IntegerType()},
    numeric_key=True,
)

TRANSACTIONS = Entity(
    name="transactions", key="booking_id",
    fields=(
        _f("created_at", "string", "transaction_details", "Created At"),
        _f("customer_id", "double", "transaction_details", "Customer Id"),
        _f("booking_id", "string", None, "Booking Id"),
        _f("session_id", "string", "transaction_details", "Session Id"),
        _f("product_metadata", "string", "transaction_details", "Product Metadata"),
        _f("payment_method", "string", "transaction_details", "Payment Method"),
        _f("payment_status", "string", "payment_info", "Payment Status"),
        _f("promo_amount", "double", "payment_info", "Promo Amount"),
        _f("promo_code", "string", "payment_info", "Promo Code"),
        _f("shipment_fee", "double", "payment_info", "Shipment Fee"),
        _f("shipment_date_limit", "string", "shipment_info", "Shipment Date Limit"),
        _f("shipment_location_lat", "double", "shipment_info", "Shipment Location Lat"),
        _f("shipment_location_long", "double", "shipment_info", "Shipment Location Long"),
        _f("total_amount", "double", "shipment_info", "Total Amount"),
    ),
    feed_types={"customer_id": T.LongType()},
)

# Defaults the click loader gives to absent trailing fields, in field order.
CLICK_DEFAULTS = ("UNKNOWN_SESSION", "UNKNOWN_EVENT", "1970-01-01T00:00:00Z",
                  "UNKNOWN_EVENT_ID", "UNKNOWN_SOURCE", "event")

CLICK_STREAM = Entity(
    name="click_stream", key="session_id",
    fields=(
        _f("session_id", "string", None, "Session Id", default=""),
        _f("event_name", "string", "event_details", "Event Name"),
        _f("event_time", "string", "event_details", "Event Time"),
        _f("event_id", "string", "event_details", "Event Id"),
        _f("traffic_source", "string", "traffic_info", "Traffic Source"),
        _f("event_metadata", "string", "metadata", "Event Metadata", nullable=True, default=""),
    ),
    click_defaults=CLICK_DEFAULTS,
)

ENTITIES: dict[str, Entity] = {e.name: e for e in (CUSTOMER, PRODUCT, TRANSACTIONS, CLICK_STREAM)}

# Typed feed table of each entity.
FEEDS = {"customer": "customer_feed", "product": "product_feed",
         "transactions": "booking_feed", "click_stream": "click_feed"}

# Keys that are numbers on the wire are integral ids in the keyed tables.
NUMERIC_KEYS = {"customer": True, "product": True, "transactions": False, "click_stream": False}


def from_wire_schemas(wire_schemas: DataFrame) -> dict[str, Entity]:
    """Build entity definitions from a wire-schema table.

    The table holds one row per field (45 in all); it is metadata, so it is
    collected to the driver. Repeated rows are collapsed. The row key of a
    known entity is its defined key; for other topics it is the first field
    without a family. A non-key field without a family keeps the family the
    known entity gives it, else the family 'default'.
    """
    rows = wire_schemas.dropDuplicates(["schema_name", "position"]).orderBy("topic", "position").collect()
    by_topic: dict[str, list] = {}
    for r in rows:
        by_topic.setdefault(r["topic"], []).append(r)
    out = {}
    for topic, fields in by_topic.items():
        base = ENTITIES.get(topic)
        names = [r["field_name"] for r in fields]
        if base is not None and base.key in names:
            key = base.key
        else:
            key = next((r["field_name"] for r in fields if r["family"] is None), names[0])
        built = []
        for r in fields:
            family = r["family"]
            if r["field_name"] == key:
                family = None
            elif family is None:
                known = base.family_of(r["field_name"]) if base and r["field_name"] in base.names else None
                family = known or "default"
            built.append(Field(r["field_name"], r["wire_type"], family, r["label"],
                               bool(r["nullable"]), r["default_value"]))
        out[topic] = Entity(
            name=topic, key=key, fields=tuple(built),
            feed_types=base.feed_types if base else {},
            click_defaults=base.click_defaults if base else (),
            numeric_key=base.numeric_key if base else False,
        )
    return out


def from_record_schema(document: str, key: str | None = None) -> Entity:
    """Entity from a record schema document, as ``Entity.avro_schema_json`` or schema inference writes it.

    Families, labels and the row key come from the known entity of that name.
    Unknown records have one family, ``default``, and their first field as key.
    """
    record = json.loads(document)
    name = record["name"].removesuffix("_schema")
    names = [f["name"] for f in record["fields"]]
    base = ENTITIES.get(name)
    known = {f.name: f for f in base.fields} if base else {}
    key = key or (base.key if base and base.key in names else names[0])
    fields = []
    for f in record["fields"]:
        types = f["type"] if isinstance(f["type"], list) else [f["type"]]
        same = known.get(f["name"])
        family = None if f["name"] == key else (same and same.family) or "default"
        fields.append(Field(f["name"], next(t for t in types if t != "null"), family, same.label if same else f["name"],
                            "null" in types, f.get("default")))
    return Entity(name=name, key=key, fields=tuple(fields), feed_types=base.feed_types if base else {},
                  click_defaults=base.click_defaults if base else (), numeric_key=base.numeric_key if base else False)


# Marker of the row key's position in a positional column spec.
ROW_KEY = "ROW_KEY"


def from_column_spec(name: str, spec, key_name: str = "row_key") -> Entity:
    """Entity from a positional spec: ROW_KEY, then 'family:qualifier' per field.

    Every field is text; the key is a text key. A qualifier that several
    families use keeps its family in the field name.
    """
    spec = list(spec)
    qualifiers = [item.split(":", 1)[-1] for item in spec]
    fields = []
    for item in spec:
        if item == ROW_KEY:
            fields.append(Field(key_name, "string", None, key_name))
        else:
            family, qualifier = item.split(":", 1)
            name_in_row = item if qualifiers.count(qualifier) > 1 or qualifier == key_name else qualifier
            fields.append(Field(name_in_row, "string", family, qualifier))
    keys = [f for f in fields if f.family is None]
    if len(keys) != 1:
        raise ValueError("a column spec needs exactly one ROW_KEY entry")
    return Entity(name=name, key=key_name, fields=tuple(fields))


def column_spec(entity: Entity) -> list[str]:
    """The positional spec of an entity's wire layout."""
    return [ROW_KEY if f.family is None else f"{f.family}:{f.name}" for f in entity.fields]
