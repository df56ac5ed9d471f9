"""Schemas for the input tables and lake layers."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()

QUANTITY = DecimalType(18, 4)
PRICE = DecimalType(18, 6)
EXACT_NOTIONAL = DecimalType(37, 10)
EXACT_NOTIONAL_SUM = DecimalType(38, 10)
STORED_NOTIONAL = DecimalType(28, 6)
STORED_NOTIONAL_SUM = DecimalType(38, 6)


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by the given nullable columns."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Fields an amendment can change. They also break ties between equal versions, in this order.
TRADE_TERMS = ("symbol", "side", "quantity", "price", "executed_at", "desk")
TRADE_FIELDS = ("trade_id", "version", *TRADE_TERMS)

LANDING_LINES = schema(
    file_name=STRING, line_no=LONG, arrived_at=TIMESTAMP, line_text=STRING
)
RAW_TRADE = schema(**dict.fromkeys(TRADE_FIELDS, STRING))
RAW_FEED = schema(RAW_TRADE, ingested_at=TIMESTAMP, source_file=STRING)
# A gateway may reuse a file name, so ``delivery`` identifies which delivery of ``source_file`` a row came from.
BRONZE = schema(
    RAW_TRADE,
    corrupt_record=STRING,
    source_file=STRING,
    ingested_at=TIMESTAMP,
    delivery=STRING,
)
QUARANTINE = schema(
    BRONZE,
    reasons=STRING_ARRAY,
    batch_date=DATE,
    origin=STRING,
    recovered=BOOLEAN,
    batch=STRING,
)

_TRADE_BASE = schema(
    trade_id=STRING,
    version=INT,
    symbol=STRING,
    side=STRING,
    quantity=QUANTITY,
    price=PRICE,
)
SILVER = schema(
    _TRADE_BASE,
    executed_at=TIMESTAMP,
    desk=STRING,
    ingested_at=TIMESTAMP,
    notional=EXACT_NOTIONAL,
)
STAGED = schema(
    _TRADE_BASE, notional=STORED_NOTIONAL, executed_at=TIMESTAMP, desk=STRING
)
STAGING_REJECTS = schema(SILVER, reasons=STRING_ARRAY)
CURATED = schema(STAGED, updated_at=TIMESTAMP)
GOLD = schema(
    trade_date=DATE,
    symbol=STRING,
    desk=STRING,
    side=STRING,
    trade_count=LONG,
    total_quantity=DecimalType(28, 4),
    total_notional=EXACT_NOTIONAL_SUM,
    sum_price=DecimalType(28, 6),
    avg_price=DOUBLE,
)

CLEARING = schema(
    record_id=LONG,
    trade_id=STRING,
    symbol=STRING,
    side=STRING,
    quantity=QUANTITY,
    price=PRICE,
    executed_at=TIMESTAMP,
    received_at=TIMESTAMP,
)
INSTRUMENTS = schema(
    symbol=STRING,
    valid_from=DATE,
    instrument_name=STRING,
    asset_class=STRING,
    sector=STRING,
    lot_size=INT,
)
ENRICHED_SILVER = schema(
    SILVER,
    instrument_from=DATE,
    instrument_name=STRING,
    asset_class=STRING,
    sector=STRING,
    lot_size=INT,
    restated=BOOLEAN,
)

TEXT_FILES = schema(file_name=STRING, file_text=STRING)
JOB_CATALOG = schema(
    job_name=STRING,
    description=STRING,
    command=STRING,
    machine=STRING,
    depends_on=STRING_ARRAY,
    calendar=STRING,
    start_time=STRING,
    max_retries=INT,
    priority=STRING,
)
JOB_RUNS = schema(
    run_id=STRING,
    job_name=STRING,
    status=STRING,
    attempt=INT,
    started_at=TIMESTAMP,
    completed_at=TIMESTAMP,
    error_message=STRING,
)
JOB_ATTEMPTS = schema(
    run_id=STRING,
    attempt_no=LONG,
    status=STRING,
    started_at=TIMESTAMP,
    completed_at=TIMESTAMP,
    error_message=STRING,
)
JOB_CALENDARS = schema(calendar=STRING, due_date=DATE)
