"""Export staged rows as request bodies for a store's bulk API."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from entiloom.functions.documents import canonicalize
from entiloom.functions.json_text import json_record, with_member
from entiloom.functions.numbers import integer_divide
from entiloom.operators.skew import number_rows
from entiloom.store.tables import MERGE_ORDER, REQUIRED_FIELDS

REQUEST_ROWS = 500


def export_requests(
    staging_df: DataFrame, path: str, request_rows: int = REQUEST_ROWS
) -> DataFrame:
    """Split each batch of staging rows into requests, in merge order, and write them to a new directory.

    Each line is a JSON object with the request's ``rows``, plus the ``batch_id`` and ``request_no``
    that a sender uses to preserve order. Nothing is validated or sent. Returns one row per request
    with its ``row_count`` and its minimum and maximum staging id.
    """
    if request_rows <= 0:
        raise ValueError(f"a request must hold at least one row, not {request_rows}")
    staging_df = staging_df.select(
        "batch_id", *MERGE_ORDER, *REQUIRED_FIELDS, "context"
    )
    numbered_df = number_rows(
        staging_df, ["batch_id"], MERGE_ORDER, "row_no"
    ).withColumns(
        {
            "request_no": integer_divide(col("row_no") - 1, request_rows) + 1,
            "json": with_member(
                json_record(*REQUIRED_FIELDS), "context", canonicalize("context")
            ),
        }
    )
    requests = numbered_df.groupBy("batch_id", "request_no")
    # collect_list is bounded to request_rows rows per group, regardless of batch size.
    rows_json = expr(
        "'[' || array_join(sort_array(collect_list(struct(row_no, json))).json, ',') || ']'"
    )
    body = with_member(json_record("batch_id", "request_no"), "rows", rows_json)
    requests.agg(body.alias("body")).select("body").write.text(path)
    return requests.agg(
        count("*").alias("row_count"),
        F.min("staging_id").alias("first_staging_id"),
        F.max("staging_id").alias("last_staging_id"),
    )
