"""Split a table into deliveries: weekly or monthly batches by arrival time."""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    col,
    get,
    lit,
    regexp_extract_all,
    to_date,
    transform,
    trunc,
)

from lapsewatch.session import new_work_dir_path
from lapsewatch.sources.files import StorageDirectory
from lapsewatch.sources.tables import ManifestTable

DELIVERY_COL = "delivery"


def delivery_date(arrival_col: str, period: str) -> Column:
    """Truncate an arrival time to the first day of its 'week' (Monday) or 'month'."""
    return trunc(to_date(arrival_col), period)


def date_in_name(file_name_col: str) -> Column:
    """Extract the first valid YYYY-MM-DD date from a file name, or null if there is none."""
    matches = regexp_extract_all(
        file_name_col, lit("(?=([0-9]{4}-[0-9]{2}-[0-9]{2}))(?!0000)")
    )
    return get(array_compact(transform(matches, lambda text: text.try_cast("date"))), 0)


def deliveries(
    df: DataFrame, arrival_col: str, period: str
) -> Iterator[tuple[date, DataFrame]]:
    """Yield the start date and rows of each 'week' or 'month' of arrival, oldest first.

    The input is staged once, partitioned by delivery, so each batch reads only its own files.
    Select and filter the input beforehand. The staged copy is deleted when iteration ends, so
    consume each batch before requesting the next.
    """
    work_dir = StorageDirectory(
        df.sparkSession, new_work_dir_path(df.sparkSession, "deliveries")
    )
    try:
        staged_df = ManifestTable(
            df.sparkSession, f"{work_dir.path}/filed", partition_by=DELIVERY_COL
        ).replace(df.withColumn(DELIVERY_COL, delivery_date(arrival_col, period)))
        batch_dates = [
            row[DELIVERY_COL]
            for row in staged_df.select(DELIVERY_COL).distinct().collect()
        ]
        if None in batch_dates:
            raise ValueError(f"Rows with a null {arrival_col} belong to no delivery")
        for batch_date in sorted(batch_dates):
            yield batch_date, staged_df.filter(col(DELIVERY_COL) == batch_date).drop(
                DELIVERY_COL
            )
    finally:
        work_dir.remove("filed")
