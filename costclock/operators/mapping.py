"""Cost-unit configurations: flattening and validation.

A configuration is JSON ``{"cost_units": {key: {"label", "outlook", "kapow"}}}``
with units in order. It is flattened to rows of (unit, feed, category); the
mapping is configuration data of fixed size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEEDS = ["outlook", "kapow"]
REQUIRED_UNITS = ["default_cost_unit", "overhead"]
DEFAULT_UNIT = "default_cost_unit"
# Category that must be mapped to the default unit for the calendar feed.
REQUIRED_DEFAULT_CATEGORY = "outlook_default"
# Report columns a unit key may not shadow, compared ignoring case.
RESERVED_NAMES = [
    "employee_id",
    "date",
    "day_category",
    "booked_minutes",
    "event_minutes",
    "event_minutes_exceed_booked_minutes",
    "non_event_minutes",
    "default_cost_unit_inkl_non_event_minutes",
]

_UNIT_SCHEMA = "struct<label: string, outlook: array<string>, kapow: array<string>>"
_CONFIG_SCHEMA = f"struct<cost_units: map<string, {_UNIT_SCHEMA}>>"


def units(unit_configs: DataFrame) -> DataFrame:
    """One row per config and unit: key, 0-based position, label and feed lists."""
    parsed = unit_configs.select(
        "config_id", F.from_json("config_json", _CONFIG_SCHEMA).alias("cfg")
    )
    return parsed.select(
        "config_id", F.posexplode("cfg.cost_units").alias("unit_ordinal", "cost_unit", "u")
    ).select(
        "config_id",
        "cost_unit",
        F.col("unit_ordinal").cast("int").alias("unit_ordinal"),
        F.col("u.label").alias("label"),
        F.col("u.outlook").alias("outlook"),
        F.col("u.kapow").alias("kapow"),
    )


def cost_unit_map(unit_configs: DataFrame) -> DataFrame:
    """One row per config, unit, feed and listed category, keeping unit order."""
    u = units(unit_configs)
    feeds = F.array(
        *[F.struct(F.lit(f).alias("source"), F.col(f).alias("items")) for f in FEEDS]
    )
    return (
        u.select("config_id", "cost_unit", "unit_ordinal", "label", F.inline(feeds))
        .select(
            "config_id",
            "cost_unit",
            "unit_ordinal",
            "label",
            "source",
            F.posexplode("items").alias("item_ordinal", "category"),
        )
        .select(
            "config_id",
            "cost_unit",
            "unit_ordinal",
            "label",
            "source",
            F.col("item_ordinal").cast("int").alias("item_ordinal"),
            "category",
        )
    )


def check_mapping(unit_configs: DataFrame) -> DataFrame:
    """One row per configuration and broken rule."""
    u = units(unit_configs)
    keys = u.groupBy("config_id").agg(F.collect_set("cost_unit").alias("keys"))
    # a configuration without any unit, or that can't be read, lacks the required ones too
    keys = unit_configs.select("config_id").distinct().join(keys, "config_id", "left").select(
        "config_id", F.coalesce("keys", F.array().cast("array<string>")).alias("keys")
    )
    missing_unit = keys.select(
        "config_id",
        F.lit("missing_unit").alias("check"),
        F.explode(F.array_except(F.array(*[F.lit(k) for k in REQUIRED_UNITS]), "keys")).alias("detail"),
    )
    missing_field = u.select(
        "config_id",
        F.lit("missing_field").alias("check"),
        F.explode(
            F.array_compact(
                F.array(
                    *[
                        F.when(F.col(f).isNull(), F.concat(F.col("cost_unit"), F.lit("." + f)))
                        for f in ["label", *FEEDS]
                    ]
                )
            )
        ).alias("detail"),
    )
    missing_default = u.where(
        (F.col("cost_unit") == DEFAULT_UNIT)
        & ~F.coalesce(F.array_contains("outlook", REQUIRED_DEFAULT_CATEGORY), F.lit(False))
    ).select(
        "config_id",
        F.lit("missing_default_category").alias("check"),
        F.lit(REQUIRED_DEFAULT_CATEGORY).alias("detail"),
    )
    repeated = (
        cost_unit_map(unit_configs)
        .groupBy("config_id", "source", "category")
        .count()
        .where(F.col("count") > 1)
        .select(
            "config_id",
            F.lit("category_repeated").alias("check"),
            F.concat_ws(":", "source", "category").alias("detail"),
        )
    )
    reserved = unit_configs.select(
        "config_id", F.explode(F.array(*[F.lit(n) for n in RESERVED_NAMES])).alias("name")
    ).withColumn("is_key", F.lit(False))
    names = u.select("config_id", F.col("cost_unit").alias("name"), F.lit(True).alias("is_key"))
    collisions = (
        names.unionByName(reserved)
        .groupBy("config_id", F.lower("name").alias("folded"))
        .agg(
            F.count_if("is_key").alias("n_keys"),
            F.count(F.lit(1)).alias("n_names"),
            F.array_sort(F.collect_list("name")).alias("names"),
        )
        .where((F.col("n_keys") >= 1) & (F.col("n_names") >= 2))
        .select(
            "config_id",
            F.lit("key_collision").alias("check"),
            F.array_join("names", ",").alias("detail"),
        )
    )
    return reduce(
        DataFrame.unionByName,
        [missing_unit, missing_field, missing_default, repeated, collisions],
    )


def config_units(unit_configs: DataFrame, config_id: int) -> list[tuple[str, str | None]]:
    """(key, label) of one configuration's units in order.

    The unit list shapes the report's columns, so it is read on the driver;
    it is configuration data of fixed size.
    """
    rows = (
        units(unit_configs)
        .where(F.col("config_id") == config_id)
        .orderBy("unit_ordinal")
        .select("cost_unit", "label")
        .collect()
    )
    if not rows:
        raise ValueError(f"no cost-unit configuration {config_id}")
    return [(r["cost_unit"], r["label"]) for r in rows]


def cost_unit_map_for(unit_configs: DataFrame, config_id: int) -> DataFrame:
    """(cost_unit, source, category) rows of one configuration, each once however often it is listed.

    Joins of it carry no hint: the planner knows the size of the configurations'
    file and broadcasts it while that is small.
    """
    return cost_unit_map(unit_configs).where(F.col("config_id") == config_id).select("cost_unit", "source", "category").distinct()


def mapped_by_source(unit_configs: DataFrame, config_id: int) -> dict[str, list[str]]:
    """Mapped categories per feed, with repeats, in configuration order."""
    rows = (
        cost_unit_map(unit_configs)
        .where(F.col("config_id") == config_id)
        .orderBy("unit_ordinal", "source", "item_ordinal")
        .select("source", "category")
        .collect()
    )
    out: dict[str, list[str]] = {f: [] for f in FEEDS}
    for r in rows:
        out.setdefault(r["source"], []).append(r["category"])
    return out
