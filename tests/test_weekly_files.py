"""Tests that weekly ingestion parses each file name's date once, regardless of line count."""

from datetime import date

from pyspark.sql.functions import expr, lit, udf

from lapsewatch.models.package import ModelPackage
from lapsewatch.models.scorers import LinearModel
from lapsewatch.plans import weekly
from lapsewatch.session import materialize
from lapsewatch.sources.deliveries import date_in_name
from lapsewatch.sources.inputs import read_table


def test_file_name_is_parsed_once_per_file(spark, output, monkeypatch):
    parse_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda name: parse_count.add(1) or name)
    monkeypatch.setattr(
        weekly, "date_in_name", lambda name: date_in_name(counting_udf(name))
    )
    monkeypatch.setattr(
        weekly.WeeklyRetrainingPipeline, "_run", lambda self, cycles, weeks: dict(weeks)
    )
    # The file names and the event are synthetic test data.
    file_names_sql = "'a-2025-03-08', 'b-2025-03-09', 'c-2025-03-16', 'undated'"
    lines_df = spark.range(400).select(
        expr(f"array({file_names_sql})[id % 4] AS file_name"),
        lit('{"userId": "1", "ts": 1, "page": "Home"}').alias("raw_line"),
    )

    pipeline = weekly.WeeklyRetrainingPipeline(
        ModelPackage("model", LinearModel((), (), 0.0)), output
    )
    events_by_week = pipeline.follow_files(
        materialize(lines_df), today=date(2025, 3, 16)
    )
    event_counts = {
        week: events_df.count() for week, events_df in events_by_week.items()
    }
    assert event_counts == {date(2025, 3, 9): 100, date(2025, 3, 16): 100}
    assert read_table(spark, f"{output}/undated_files").collect() == [("undated",)]
    assert read_table(spark, f"{output}/lines").columns[-3:] == [
        "status",
        "event_date",
        "week",
    ]
    assert parse_count.value == 4
