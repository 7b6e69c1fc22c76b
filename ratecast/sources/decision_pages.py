"""Parse web pages whose first HTML table lists an economy's rate decisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.functions.html_text import (
    cell_text,
    extract_first_table_rows,
    extract_row_cells,
)
from ratecast.operators.reshape import with_computed_once

TEXT_COLUMNS = ("date_text", "change_text", "cash_rate_text")

# Header of the links column, and the pattern that identifies footer rows.
LINKS_HEADING = "Related Documents"
FOOTER_PATTERN = "Legend|Cash rate"


def read_pages(pages: DataFrame) -> DataFrame:
    """Explode `html` into one row per non-header table row. An unparseable page yields one row with a `reason`.

    `row_no` indexes all table rows, with the header at 0. Split the result with `filter_decision_rows` and
    `unusable_pages`.
    """
    reason = F.when(F.size("_rows") == 0, "no_table").when(
        F.col("_links") == 0, "no_links_heading"
    )
    tables_df = _extract_html_table(pages).withColumn("reason", reason)
    table_rows = F.posexplode_outer(
        F.when(F.col("reason").isNull(), F.col("_rows"))
    ).alias("row_no", "_row")
    rows_df = tables_df.select("*", table_rows).where(~F.col("row_no").eqNullSafe(0))
    text_cols = {
        name: cell_text(
            F.get(
                "_cells",
                F.when(F.col("_links") > index + 1, index).otherwise(index + 1),
            )
        )
        for index, name in enumerate(TEXT_COLUMNS)
    }
    parsed_df = with_computed_once(
        rows_df.withColumn("_cells", extract_row_cells(F.col("_row"))), text_cols
    )
    return parsed_df.drop("_rows", "_row", "_cells", "_links")


def filter_decision_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the decision rows, excluding footers and rows with a null `date_text`."""
    return parsed_df.where(~F.col("date_text").rlike(FOOTER_PATTERN)).drop("reason")


def unusable_pages(parsed_df: DataFrame) -> DataFrame:
    """Return unparseable pages (error pages, truncated pages or changed layouts) with their `reason`."""
    return parsed_df.where(F.col("reason").isNotNull()).drop("row_no", *TEXT_COLUMNS)


def _extract_html_table(pages: DataFrame) -> DataFrame:
    """Replace `html` with the table's `_rows` and `_links`, the 1-based position of the links column (0 if absent)."""
    tables_df = with_computed_once(
        pages, {"_rows": extract_first_table_rows(F.col("html"))}
    ).drop("html")
    headers = F.transform(extract_row_cells(F.get("_rows", 0)), cell_text)
    return with_computed_once(
        tables_df, {"_links": F.array_position(headers, LINKS_HEADING)}
    )
