"""Trip records held in memory, and type inference over JSON payload tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.schema import RAW_TRIP_SCHEMA, TRIP_FIELDS
from cabflow.sources.payloads import json_object


def records_to_frame(
    spark: SparkSession,
    records: Iterable[Mapping[str, object]],
    schema: T.StructType | None = RAW_TRIP_SCHEMA,
) -> DataFrame:
    """Turn a small in-memory list of trip dicts into a DataFrame.

    With the default all-text schema every value is kept as its ``str`` form,
    which works for an empty list and for mixed int/float values alike. Pass
    ``schema=None`` to let Spark infer the types from the values instead.
    """
    rows = list(records)
    if schema is None:
        return spark.createDataFrame(rows)
    names = [f.name for f in schema.fields]
    text = all(isinstance(f.dataType, T.StringType) for f in schema.fields)

    def value(r: Mapping[str, object], n: str) -> object:
        v = r.get(n)
        return None if v is None else (str(v) if text else v)

    return spark.createDataFrame([tuple(value(r, n) for n in names) for r in rows], schema)


def infer_trip_types(payloads: DataFrame, payload_col: str = "payload") -> T.StructType:
    """Infer the types of the ten trip fields from the values in a payload table.

    Inference runs as a distributed aggregate (``schema_of_variant_agg``) over
    the bodies that are JSON objects; only the merged schema, a short string,
    comes back to the driver. Fields never seen become text.
    """
    valid = payloads.where(json_object(F.col(payload_col)).isNotNull())
    variant = F.expr(f"try_parse_json(`{payload_col}`)")
    per_field = [
        F.expr(f"schema_of_variant_agg(variant_get(v, '$.{name}'))").alias(name)
        for name in TRIP_FIELDS
    ]
    row = valid.select(variant.alias("v")).select(*per_field).first()
    fields = {}
    for name in TRIP_FIELDS:
        text = row[name] if row is not None else None
        try:
            fields[name] = T.DataType.fromDDL(text) if text else T.StringType()
        except Exception:
            fields[name] = T.StringType()
    out = []
    for name in TRIP_FIELDS:
        dt = fields.get(name, T.StringType())
        if isinstance(dt, (T.NullType, T.VariantType)) or not isinstance(dt, T.AtomicType):
            dt = T.StringType()
        if isinstance(dt, T.DecimalType):
            dt = T.DoubleType()
        out.append(T.StructField(name, dt))
    return T.StructType(out)


def payload_records(
    payloads: DataFrame, payload_col: str = "payload", keep: tuple[str, ...] = ("seq",)
) -> DataFrame:
    """Payload bodies as typed records, with column types inferred from the values.

    The distributed counterpart of :func:`records_to_frame` with inference: a
    value that does not fit the inferred type of its field reads as null.
    """
    schema = infer_trip_types(payloads, payload_col)
    parsed = F.from_json(F.col(payload_col), schema, {"allowSingleQuotes": "false"})
    obj_ok = json_object(F.col(payload_col)).isNotNull()
    return payloads.where(obj_ok).select(*keep, parsed.alias("r")).select(*keep, "r.*")
