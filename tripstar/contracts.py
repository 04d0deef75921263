"""Row contracts and table layouts.

A contract is an ordered list of fields.  Each field has a kind (``integer``, ``number``,
``datetime`` or ``string``) and a rule:

* ``R`` - must be present and not null;
* ``N`` - may be absent from the input, but when present must not be null;
* ``O`` - may be absent or null.

The trip contract below describes a yellow taxi trip record; the zone contract a row of
the zone list.  Validation (``tripstar.operators.validate``) compiles a contract into one
Spark expression per row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Field:
    name: str
    kind: str  # integer | number | datetime | string
    rule: str  # R | N | O
    dtype: T.DataType

    @property
    def not_null(self) -> bool:
        return self.rule in ("R", "N")


def _f(name: str, kind: str, rule: str, dtype: T.DataType) -> Field:
    return Field(name, kind, rule, dtype)


# The nineteen trip fields, in file order, with their kinds, rules and file types.
TRIP_CONTRACT: tuple[Field, ...] = (
    _f("VendorID", "integer", "R", T.LongType()),
    _f("tpep_pickup_datetime", "datetime", "R", T.TimestampNTZType()),
    _f("tpep_dropoff_datetime", "datetime", "R", T.TimestampNTZType()),
    _f("passenger_count", "number", "O", T.DoubleType()),
    _f("trip_distance", "number", "O", T.DoubleType()),
    _f("RatecodeID", "integer", "N", T.DoubleType()),
    _f("store_and_fwd_flag", "string", "O", T.StringType()),
    _f("PULocationID", "integer", "N", T.LongType()),
    _f("DOLocationID", "integer", "N", T.LongType()),
    _f("payment_type", "integer", "N", T.LongType()),
    _f("fare_amount", "number", "N", T.DoubleType()),
    _f("extra", "number", "O", T.DoubleType()),
    _f("mta_tax", "number", "N", T.DoubleType()),
    _f("tip_amount", "number", "O", T.DoubleType()),
    _f("tolls_amount", "number", "O", T.DoubleType()),
    _f("improvement_surcharge", "number", "O", T.DoubleType()),
    _f("total_amount", "number", "N", T.DoubleType()),
    _f("congestion_surcharge", "number", "O", T.DoubleType()),
    _f("airport_fee", "number", "O", T.DoubleType()),
)

TRIP_COLUMNS: tuple[str, ...] = tuple(f.name for f in TRIP_CONTRACT)

# Nine money columns of a trip, in file order.
AMOUNT_COLUMNS: tuple[str, ...] = (
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee",
)

# Integer-coded trip fields.
INTEGER_COLUMNS: tuple[str, ...] = tuple(f.name for f in TRIP_CONTRACT if f.kind == "integer")

TRIP_SCHEMA = T.StructType([T.StructField(f.name, f.dtype, True) for f in TRIP_CONTRACT])

# The declared read schema of a trip file: the trip fields plus an error placeholder and a
# surrogate-key placeholder that the files themselves never carry.
DECLARED_TRIP_SCHEMA = T.StructType(
    list(TRIP_SCHEMA.fields)
    + [T.StructField("custom_errors", T.StringType(), True), T.StructField("Id", T.IntegerType(), True)]
)

# Zone list: the id must be a whole number; the three names must be present.
ZONE_CONTRACT: tuple[Field, ...] = (
    _f("LocationID", "integer", "R", T.LongType()),
    _f("Borough", "string", "N", T.StringType()),
    _f("Zone", "string", "N", T.StringType()),
    _f("service_zone", "string", "N", T.StringType()),
)

ZONE_COLUMNS: tuple[str, ...] = tuple(f.name for f in ZONE_CONTRACT)

MONEY = T.DecimalType(10, 2)

# The typed fact layout written by audited loads, in column order.
FACT_SCHEMA = T.StructType([
    T.StructField("Id", T.LongType()),
    T.StructField("VendorDimensionId", T.IntegerType()),
    T.StructField("RateCodeDimensionId", T.IntegerType()),
    T.StructField("PickupLocationDimensionId", T.IntegerType()),
    T.StructField("DropLocationDimensionId", T.IntegerType()),
    T.StructField("PickupDate", T.DateType()),
    T.StructField("DropDate", T.DateType()),
    T.StructField("PickupTime", T.StringType()),
    T.StructField("DropTime", T.StringType()),
    T.StructField("PaymentTypeDimensionId", T.IntegerType()),
    T.StructField("StoreAndForwardFlag", T.StringType()),
    T.StructField("PassengerCount", T.IntegerType()),
    T.StructField("FareAmount", MONEY),
    T.StructField("ExtraAmount", MONEY),
    T.StructField("MtaTaxAmount", MONEY),
    T.StructField("TipAmount", MONEY),
    T.StructField("TollsAmount", MONEY),
    T.StructField("ImprovementSurcharge", MONEY),
    T.StructField("TotalAmount", MONEY),
    T.StructField("CongestionSurcharge", MONEY),
    T.StructField("AirportFee", MONEY),
    T.StructField("BatchNo", T.LongType()),
    T.StructField("LastUpdatedOn", T.TimestampType()),
])

FACT_COLUMNS: tuple[str, ...] = tuple(f.name for f in FACT_SCHEMA.fields)

# Trip amount column -> fact amount column.
AMOUNT_TO_FACT: dict[str, str] = {
    "fare_amount": "FareAmount",
    "extra": "ExtraAmount",
    "mta_tax": "MtaTaxAmount",
    "tip_amount": "TipAmount",
    "tolls_amount": "TollsAmount",
    "improvement_surcharge": "ImprovementSurcharge",
    "total_amount": "TotalAmount",
    "congestion_surcharge": "CongestionSurcharge",
    "airport_fee": "AirportFee",
}

# Trip code column -> fact key column (cast to int in the typed layout).
CODE_TO_FACT: dict[str, str] = {
    "VendorID": "VendorDimensionId",
    "RatecodeID": "RateCodeDimensionId",
    "PULocationID": "PickupLocationDimensionId",
    "DOLocationID": "DropLocationDimensionId",
    "payment_type": "PaymentTypeDimensionId",
}

# The ledger of load attempts: one row per attempt, one more row when it is closed.
LEDGER_SCHEMA = T.StructType([
    T.StructField("BatchId", T.LongType()),
    T.StructField("FileName", T.StringType()),
    T.StructField("TotalGoodRecords", T.LongType()),
    T.StructField("TotalBadRecords", T.LongType()),
    T.StructField("StartDateTime", T.TimestampType()),
    T.StructField("EndDateTime", T.TimestampType()),
    T.StructField("Status", T.StringType()),
])

ERROR_LOG_SCHEMA = T.StructType([
    T.StructField("custom_errors", T.StringType()),
    T.StructField("BatchNo", T.LongType()),
    T.StructField("logtime", T.TimestampType()),
])

# Trip file families, told apart by a marker in the file stem.
FAMILY_MARKERS: dict[str, str] = {
    "yellow": "yellow_",
    "green": "green_",
    "fhv": "fhv_",
    "fhvhv": "fhvhv_",
}
