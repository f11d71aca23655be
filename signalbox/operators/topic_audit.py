"""Audit the vehicle topic for duplicate messages and schema drift."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalbox.functions.times import micros_between
from signalbox.operators.entities import json_type, marked_entities, shape_of, unmarked
from signalbox.operators.sequences import slice_skewed_keys, with_running_aggregates
from signalbox.schemas import ENTITY_PATHS
from signalbox.workspace import checkpoint_df


def find_duplicate_messages(messages: DataFrame) -> DataFrame:
    """Return messages that duplicate an earlier payload, each with its occurrence number.

    Payloads are compared by SHA-256 digest to avoid shuffling their text.
    """
    digests = checkpoint_df(
        messages.filter(F.col("payload").isNotNull()).select(
            F.unhex(F.sha2("payload", 256)).alias("digest"),
            "msg_offset",
            "proctime",
            F.octet_length("payload").cast("bigint").alias("size_bytes"),
        )
    )
    occurrences = with_running_aggregates(
        slice_skewed_keys(digests, ["digest"], "msg_offset"),
        ["digest"],
        ["msg_offset"],
        before={
            "first_offset": ("min", F.col("msg_offset")),
            "earlier": ("sum", F.lit(1)),
            "sent_before": ("nearest", F.col("proctime")),
        },
    )
    return occurrences.filter(F.col("earlier") > 0).select(
        "msg_offset",
        "first_offset",
        (F.col("earlier") + 1).alias("copy_no"),
        micros_between(F.col("sent_before"), F.col("proctime")).alias("delay_us"),
        "size_bytes",
    )


def profile_fields(messages: DataFrame) -> DataFrame:
    """Profile each entity field path and JSON type: its count, offset range and whether any job reads it.

    Entities are first counted by shape. Each iteration then flattens one level of the distinct shapes until no
    objects remain, so the topic is scanned once regardless of nesting depth.
    """

    def aggregate_stats(df: DataFrame, *keys: str) -> DataFrame:
        aggregations = {
            "occurrences": F.sum,
            "first_offset": F.min,
            "last_offset": F.max,
        }
        return df.groupBy(*keys).agg(
            *(agg_func(name).alias(name) for name, agg_func in aggregations.items())
        )

    offset = F.col("msg_offset")
    stat_cols = ["occurrences", "first_offset", "last_offset"]
    objects = marked_entities(messages).withColumns(
        {"prefix": F.lit(""), "shape": shape_of(F.col("marked"))}
        | dict(zip(stat_cols, (F.lit(1), offset, offset)))
    )
    levels: list[DataFrame] = []
    while not levels or not objects.isEmpty():
        shapes = aggregate_stats(objects, "prefix", "shape").withColumn(
            "parent", F.sha2("shape", 256)
        )
        fields = shapes.select(
            "prefix",
            "parent",
            *stat_cols,
            F.posexplode(F.from_json("shape", "map<string, string>"))
        )
        # If an object has duplicate keys, keep the last value.
        deduplicated = fields.groupBy("prefix", "parent", *stat_cols, "key").agg(
            F.max_by("value", "pos").alias("shape")
        )
        field_exprs = {
            "field_path": F.concat("prefix", unmarked(F.col("key"))),
            "json_type": json_type(F.col("shape")),
        }
        levels.append(checkpoint_df(deduplicated.withColumns(field_exprs)))
        objects = (
            levels[-1]
            .filter("json_type = 'object'")
            .withColumn("prefix", F.concat("field_path", F.lit(".")))
        )
    profile = aggregate_stats(
        reduce(DataFrame.union, levels).filter("json_type != 'object'"),
        "field_path",
        "json_type",
    )
    return profile.withColumn(
        "consumed", F.col("field_path").isin(*ENTITY_PATHS.values())
    )
