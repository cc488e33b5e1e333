"""Fixed schemas of the inputs and outputs. Nothing is inferred from data."""

from pyspark.sql import types as T

#: Raw capture export: one XML event per row with its file and offset lineage.
RAW = T.StructType(
    [
        T.StructField("source_id", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("file_offset", T.LongType()),
        T.StructField("timestamp_utc", T.TimestampNTZType()),
        T.StructField("event_data", T.StringType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW.fields]

#: Catalog of database names per server.
DATABASES = T.StructType(
    [
        T.StructField("source_id", T.StringType()),
        T.StructField("database_id", T.IntegerType()),
        T.StructField("db_name", T.StringType()),
    ]
)

#: Bookmark log: one row per non-empty run and log family.
BOOKMARKS = T.StructType(
    [
        T.StructField("source_id", T.StringType()),
        T.StructField("tracker", T.StringType()),
        T.StructField("log_family", T.StringType()),
        T.StructField("timestamp_utc", T.TimestampNTZType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("file_offset", T.LongType()),
    ]
)
BOOKMARK_COLUMNS = [f.name for f in BOOKMARKS.fields]

#: Ordered program-name rules.
PROGRAM_RULES = T.StructType(
    [
        T.StructField("rule_order", T.LongType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("prefix", T.StringType()),
        T.StructField("label", T.StringType()),
    ]
)

#: Shape of a capture payload as read by ``from_xml`` inside an element of its own. The
#: root element's attributes are ``_name`` and ``_timestamp``; ``data`` and ``action``
#: children hold a ``value`` child and, for some data children, a ``text`` child.
PAYLOAD_XML = (
    "event array<struct<`_name`: string, `_timestamp`: string, "
    "data: array<struct<`_name`: string, value: string, text: string>>, "
    "action: array<struct<`_name`: string, value: string>>>>, "
    "payload_end array<string>, others array<string>, `_VALUE` string, _corrupt_record string"
)

#: The six identity text columns of a registry row, in display order.
IDENTITY_TEXT = [
    "host_name",
    "program_name",
    "db_name",
    "nt_user_name",
    "login_name",
    "original_login_name",
]

REGISTRY_COLUMNS = [
    "source_id",
    *IDENTITY_TEXT,
    "is_dac",
    "first_seen",
    "last_active",
    "identity_key",
]

DAILY_COLUMNS = [
    "source_id",
    *IDENTITY_TEXT,
    "is_dac",
    "event_date",
    "event_timestamp",
    "file_name",
    "file_offset",
    "identity_key",
]

LEDGER_COLUMNS = [
    "source_id",
    *IDENTITY_TEXT,
    "client_net_address",
    "failed_at",
    "event_data",
    "event_date",
    "event_key",
]

REJECT_COLUMNS = [*RAW_COLUMNS, "reasons"]

#: Longest name the registry and ledger store, and longest client address.
MAX_NAME_LENGTH = 128
MAX_ADDRESS_LENGTH = 48


def _schema(cols: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in cols])


_S, _B, _TS, _D, _L = T.StringType(), T.BooleanType(), T.TimestampNTZType(), T.DateType(), T.LongType()

REGISTRY_SCHEMA = _schema(
    [("source_id", _S), *[(c, _S) for c in IDENTITY_TEXT], ("is_dac", _B),
     ("first_seen", _TS), ("last_active", _TS), ("identity_key", _S)]
)

DAILY_SCHEMA = _schema(
    [("source_id", _S), *[(c, _S) for c in IDENTITY_TEXT], ("is_dac", _B), ("event_date", _D),
     ("event_timestamp", _TS), ("file_name", _S), ("file_offset", _L), ("identity_key", _S)]
)

LEDGER_SCHEMA = _schema(
    [("source_id", _S), *[(c, _S) for c in IDENTITY_TEXT], ("client_net_address", _S),
     ("failed_at", _TS), ("event_data", _S), ("event_date", _D), ("event_key", _S)]
)

REJECT_SCHEMA = T.StructType([*RAW.fields, T.StructField("reasons", T.ArrayType(T.StringType()))])
