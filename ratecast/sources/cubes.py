"""Parse statistical cubes in SDMX-style JSON, where series and periods are referenced by member index.

Each message includes its own dimensions, so all transformations here are per-row and require no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.operators.reshape import stack_rows, with_computed_once
from ratecast.sources.json_text import parse_json_objects, with_json_object

_DIMENSION_LEVELS = ("series", "observation")
# Captures the first element of a compact JSON array if it is a number.
_LEADING_NUMBER_PATTERN = r"\A\[(-?[0-9][^,\]]*)"


def extract_dimension_members(cubes: DataFrame) -> DataFrame:
    """Return one row per member of each series-level and observation-level dimension."""
    levels = [
        {"dimension_level": F.lit(level), "dimensions": _parse_dimensions(level)}
        for level in _DIMENSION_LEVELS
    ]
    return (
        _with_data_sections(cubes, "structures string")
        .select("cube_id", stack_rows(levels))
        .select("*", F.posexplode("dimensions").alias("dimension_pos", "dimension"))
        .select(
            "*",
            F.posexplode(_parse_members(F.col("dimension"))).alias(
                "member_pos", "member"
            ),
        )
        .select(
            "cube_id",
            "dimension_level",
            "dimension_pos",
            F.col("dimension.id").alias("dimension_id"),
            "member_pos",
            F.col("member.id").alias("member_id"),
            F.col("member.name").alias("member_name"),
        )
    )


def observations(cubes: DataFrame) -> DataFrame:
    """Return one row per series and period present in each message's first dataset."""
    return _explode_series(cubes).select("cube_id", "series_key", F.inline("points"))


def build_series_catalogue(cubes: DataFrame) -> DataFrame:
    """Return one row per series, with a label built from its member names and its latest non-null value."""

    def get_member_name(key_part: Column, dimension: Column) -> Column:
        member = F.get(F.get("members", dimension), _position(key_part))
        return F.coalesce(member["name"], member["id"], F.lit("?"))

    non_null_points = F.filter("points", lambda point: point.obs_value.isNotNull())
    dated_points = F.filter(non_null_points, lambda point: point.period_id.isNotNull())
    sort_fields = ("period_id", "period_index", "obs_value")
    latest = F.array_max(
        F.transform(
            dated_points,
            lambda point: F.struct(*(point[name].alias(name) for name in sort_fields)),
        )
    )
    return (
        _explode_series(cubes)
        .where(F.size("points") > 0)
        .select(
            "cube_id",
            "series_key",
            F.array_join(
                F.transform(F.split("series_key", ":"), get_member_name), " | "
            ).alias("series_label"),
            F.size(non_null_points).cast("long").alias("value_count"),
            latest.period_id.alias("latest_period"),
            latest.obs_value.alias("latest_value"),
        )
    )


def _explode_series(cubes: DataFrame) -> DataFrame:
    """Return one row per series, with its `points` and the `members` of each series-level dimension."""

    def parse_point(entry: Column) -> Column:
        index = _position(entry["key"])
        return F.struct(
            index.alias("period_index"),
            F.get("periods", index).alias("period_id"),
            F.regexp_extract(entry["value"], _LEADING_NUMBER_PATTERN, 1)
            .try_cast("double")
            .alias("obs_value"),
        )

    parsed_cols = {
        "members": F.transform(_parse_dimensions("series"), _parse_members),
        "periods": _parse_members(F.get(_parse_dimensions("observation"), 0))["id"],
        "all_series": F.from_json(
            F.get_json_object("data.dataSets", "$[0].series"), "map<string, string>"
        ),
    }
    series_df = with_computed_once(
        _with_data_sections(cubes, "structures string, dataSets string"), parsed_cols
    ).select(
        "cube_id",
        "members",
        "periods",
        F.explode("all_series").alias("series_key", "series"),
    )
    entries = F.map_entries(
        F.from_json("series", "observations map<string, string>").observations
    )
    points = F.filter(
        F.transform(entries, parse_point), lambda point: point.period_index.isNotNull()
    )
    return with_computed_once(series_df, {"points": points})


def _with_data_sections(cubes: DataFrame, sections_schema: str) -> DataFrame:
    """Keep messages whose body is a valid JSON object, extracting the requested `data` sections in the same pass."""
    parsed_df = with_json_object(
        cubes, "body", f"data struct<{sections_schema}>", "message"
    )
    return parsed_df.select("cube_id", "message.data").where(F.col("data").isNotNull())


def _parse_dimensions(level: str) -> Column:
    dimensions_json = F.get_json_object("data.structures", f"$[0].dimensions.{level}")
    return parse_json_objects(dimensions_json, "struct<id string, values string>")


def _parse_members(dimension: Column) -> Column:
    return parse_json_objects(dimension["values"], "struct<id string, name string>")


def _position(text: Column) -> Column:
    return F.when(text.rlike(r"\A[0-9]{1,9}\z"), text.try_cast("int"))
