"""Jobs over the CSV post exports (one row per physical line of each export file)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordtide.operators.cleaning import clean_posts
from wordtide.operators.topics import topic_series
from wordtide.plans import common
from wordtide.plans.report_jobs import compare_topics
from wordtide.plans.topic_jobs import (
    GLOBAL_SUPPORT, MAX_WINDOWS, MIN_WINDOWS, WINDOW_SUPPORT, corpus_topics, ranked_band, windows_of,
)
from wordtide.session import keep, scratch_path
from wordtide.sources import csv_export
from wordtide.sources.writers import write_itemsets_csv, write_table, write_topic_series_csv


def read_posts_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export records read per RFC 4180 by each file's header: file_name, record_no, nine columns."""
    return csv_export.read_posts_csv(common.export_lines(spark, data_dir))


def read_posts_csv_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines read one line per record, as a reader without multi-line quoting does."""
    return csv_export.read_posts_csv_default(common.export_lines(spark, data_dir))


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: lines, header, BOM, CRLF, records and malformed records."""
    return csv_export.export_file_audit(common.export_lines(spark, data_dir))


def export_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed export records with their file and first line number."""
    return csv_export.malformed_records(common.export_lines(spark, data_dir))


def _cleaned_exports(lines: DataFrame, stops: list[str], out: str) -> DataFrame:
    """Write the malformed records and the baskets of the others below ``out``; return the baskets as written."""
    write_table(csv_export.malformed_records(lines), f"{out}/malformed")
    write_table(clean_posts(csv_export.read_posts_csv(lines), stops, keep=("file_name", "record_no")), f"{out}/baskets")
    return lines.sparkSession.read.parquet(f"{out}/baskets")


def clean_exported_posts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The cleaning job over the export files: file_name, record_no, day, tokens.

    Below ``out`` (or the checkpoint folder) it writes ``baskets`` and, with file and first line number, ``malformed``.
    """
    return _cleaned_exports(common.export_lines(spark, data_dir), common.stop_list(spark, data_dir),
                            out or scratch_path(spark, "clean-exports"))


def load_exported_posts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The export records as a typed posts table; ``bad_columns`` names the values that don't fit their type.

    Below ``out`` (or the checkpoint folder) it writes ``posts`` and, with file and first line number, ``malformed``.
    """
    lines, out = common.export_lines(spark, data_dir), out or scratch_path(spark, "load-exports")
    write_table(csv_export.malformed_records(lines), f"{out}/malformed")
    write_table(csv_export.typed_posts(csv_export.read_posts_csv(lines)), f"{out}/posts")
    return spark.read.parquet(f"{out}/posts")


def exports_to_topic_reports(spark: SparkSession, data_dir: str, out: str | None = None,
                             global_support: float = GLOBAL_SUPPORT, window_support: float = WINDOW_SUPPORT,
                             min_windows: int = MIN_WINDOWS, max_windows: int = MAX_WINDOWS) -> DataFrame:
    """From CSV exports to topic reports: items, global_freq, n_windows, kind (found in both reports, or in one only).

    Below ``out`` (or the checkpoint folder) it writes the ``malformed`` records, the cleaned ``baskets``, the ranked
    ``global`` and ``persistent`` topics, and the watched topics' ``series``, one line for each topic.
    """
    out = out or scratch_path(spark, "topic-reports")
    baskets = _cleaned_exports(common.export_lines(spark, data_dir), common.stop_list(spark, data_dir), out)
    whole_corpus = keep(corpus_topics(baskets, global_support))
    calendar, windowed = windows_of(baskets, window_support)
    windowed = keep(windowed)
    write_itemsets_csv(whole_corpus, f"{out}/global")
    write_itemsets_csv(ranked_band(windowed, min_windows, max_windows), f"{out}/persistent",
                       value_col="n_windows", out_name="count")
    write_topic_series_csv(topic_series(windowed, calendar, common.watch_topics(spark, data_dir)), f"{out}/series")
    return compare_topics(whole_corpus, windowed, min_windows, max_windows)
