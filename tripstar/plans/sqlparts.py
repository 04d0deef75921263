"""SQL building blocks used to state what the reports compute, for checks with an independent
engine (DuckDB) over the same tables.  Each block is a common table expression."""

from tripstar.contracts import TRIP_CONTRACT

_NOT_NULL = [f.name for f in TRIP_CONTRACT if f.not_null]
_NUMBERS = [f.name for f in TRIP_CONTRACT if f.kind == "number" or (f.kind == "integer" and f.name == "RatecodeID")]


def _trip_error_sql() -> str:
    parts = []
    for f in TRIP_CONTRACT:
        checks = []
        if f.not_null:
            checks.append(f"WHEN {f.name} IS NULL THEN '{f.name}:null'")
        if f.name == "RatecodeID":
            checks.append(
                f"WHEN isnan({f.name}) OR isinf({f.name}) OR {f.name} <> floor({f.name}) THEN '{f.name}:type'"
            )
        elif f.kind == "number":
            checks.append(f"WHEN isnan({f.name}) OR isinf({f.name}) THEN '{f.name}:type'")
        if checks:
            parts.append("CASE " + " ".join(checks) + " END")
    return "nullif(concat_ws(';', " + ", ".join(parts) + "), '')"


# The joined error codes of a yellow_trips row.
TRIP_ERRORS_SQL = _trip_error_sql()

# yellow_trips rows with their errors.
CHECKED_TRIPS_CTE = f"checked_trips AS (SELECT *, {TRIP_ERRORS_SQL} AS errors FROM yellow_trips)"

# yellow_trips rows without errors.
VALID_TRIPS_CTE = f"valid_trips AS (SELECT * FROM yellow_trips WHERE {TRIP_ERRORS_SQL} IS NULL)"

# Zone rows that pass the zone contract, typed and trimmed; then one row per id.
ZONE_LOOKUP_CTE = r"""zone_dim AS (
  SELECT CAST(regexp_extract(trim(LocationID), '^([+-]?[0-9]+)', 1) AS BIGINT) AS LocationID,
         trim(Borough) AS Borough, trim(Zone) AS Zone, trim(service_zone) AS service_zone
  FROM taxi_zones
  WHERE regexp_matches(trim(LocationID), '^[+-]?[0-9]+(\.0+)?$')
    AND coalesce(trim(Borough), '') <> '' AND coalesce(trim(Zone), '') <> ''
    AND coalesce(trim(service_zone), '') <> ''),
zone_lookup AS (
  SELECT LocationID, Borough, Zone, service_zone FROM (
    SELECT *, row_number() OVER (PARTITION BY LocationID ORDER BY Borough, Zone, service_zone) AS rn
    FROM zone_dim) WHERE rn = 1)"""

# Each file's latest successful batch, and the fact rows of those batches.
CURRENT_FACTS_CTE = """kept AS (
  SELECT FileName, max(BatchId) AS BatchId FROM load_batches WHERE Status = 'success' GROUP BY FileName),
current_facts AS (
  SELECT f.* FROM fleet_facts f WHERE f.BatchNo IN (SELECT BatchId FROM kept))"""

# Code labels reduced to one trimmed description per (dimension, code).
CODE_LABELS_CTE = """labels AS (
  SELECT lower(trim(dimension)) AS dimension, code, min(trim(description)) AS description
  FROM code_labels GROUP BY 1, 2)"""


_INT_CODES = ("VendorID", "RatecodeID", "PULocationID", "DOLocationID", "payment_type")
_AMOUNTS = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
            "congestion_surcharge", "airport_fee")


def _load_code(f) -> str:
    c = f.name
    parts = []
    if f.not_null:
        parts.append(f"WHEN {c} IS NULL THEN '{c}:null'")
    if c == "RatecodeID":
        parts.append(f"WHEN isnan({c}) OR isinf({c}) OR {c} <> floor({c}) OR abs({c}) > 2147483647 THEN '{c}:type'")
    elif c in _INT_CODES:
        parts.append(f"WHEN abs({c}) > 2147483647 THEN '{c}:type'")
    elif c in _AMOUNTS:
        parts.append(f"WHEN isnan({c}) OR isinf({c}) OR abs({c}) >= 99999999.995 THEN '{c}:type'")
    elif f.kind == "number":
        parts.append(f"WHEN isnan({c}) OR isinf({c}) THEN '{c}:type'")
    return ("CASE " + " ".join(parts) + " END") if parts else "NULL"


# The error text of a trip row in a typed load: contract failures plus values that do not fit.
LOAD_ERRORS_SQL = "nullif(concat_ws(';', " + ", ".join(_load_code(f) for f in TRIP_CONTRACT) + "), '')"
