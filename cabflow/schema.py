"""Column names and schemas of trip records at each stage of the pipeline."""

from pyspark.sql import types as T

# The ten trip fields, in the fixed order of the ingest record.
TRIP_FIELDS = (
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
    "total_amount",
)

INT_FIELDS = ("vendor_id", "passenger_count")
TIMESTAMP_FIELDS = ("pickup_datetime", "dropoff_datetime")
DOUBLE_FIELDS = (
    "trip_distance",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
    "total_amount",
)
COORDINATE_FIELDS = (
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
)
# Fields the ingest gate requires to be strictly positive.
POSITIVE_FIELDS = ("passenger_count", "trip_distance", "total_amount")
# Fields the cleaner requires to be present (non-null, non-NaN).
REQUIRED_FIELDS = ("pickup_datetime", "dropoff_datetime", "trip_distance", "total_amount")

DATE_PART_FIELDS = ("pickup_year", "pickup_month", "pickup_day", "pickup_hour")
# The stored table is laid out by pickup day.
PARTITION_FIELDS = ("pickup_year", "pickup_month", "pickup_day")
STORED_FIELDS = TRIP_FIELDS + DATE_PART_FIELDS

# Columns that readers of the trip table do not see: the load that wrote a row
# and, for ingested rows, their 200-row batch.
LOAD_KEY = "load_id"
BATCH_KEY = "ingest_batch"


def _type_of(name: str) -> T.DataType:
    if name in INT_FIELDS or name in DATE_PART_FIELDS:
        return T.IntegerType()
    if name in TIMESTAMP_FIELDS:
        return T.TimestampType()
    return T.DoubleType()


RAW_TRIP_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in TRIP_FIELDS])
TYPED_TRIP_SCHEMA = T.StructType([T.StructField(f, _type_of(f)) for f in TRIP_FIELDS])
STORED_SCHEMA = T.StructType([T.StructField(f, _type_of(f)) for f in STORED_FIELDS])

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

CSV_LINE_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(f, T.StringType()) for f in TRIP_FIELDS]
)

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("total_trips", T.LongType()),
        T.StructField("total_distance", T.DoubleType()),
        T.StructField("average_distance", T.DoubleType()),
        T.StructField("max_distance", T.DoubleType()),
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("average_fare", T.DoubleType()),
        T.StructField("average_passengers", T.DoubleType()),
    ]
)

LOCATION_SCHEMA = T.StructType(
    [
        T.StructField("pickup_latitude", T.DoubleType()),
        T.StructField("pickup_longitude", T.DoubleType()),
        T.StructField("trip_count", T.LongType()),
    ]
)

# Size of one ingest micro-batch: accepted records are released 200 at a time.
BATCH_SIZE = 200
