"""Project gzip dumps to raw CSV files without silently dropping records."""

from __future__ import annotations

import logging
from bisect import bisect
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from larder.operators.ranking import head_sample
from larder.runtime import materialize, create_empty_df, union_by_name, write_and_read
from larder.sources import dumps
from larder.sources.folders import Folder, VersionedFolder
from larder.sources.raw_csv import read_projected_csv, write_csv_volumes
from larder.sources.volumes import assign_volumes_by_position

logger = logging.getLogger(__name__)

SAMPLE_ROWS = 250_000

# A high estimate of a record's compressed size, used to size the first file batch of a row-limited load.
_BYTES_PER_RECORD = 500
_MAX_LISTED_PROBLEMS = 20
_LOAD_METADATA_FILE = "_load.json"


class DumpsRefused(ValueError):
    """Raised when dumps cannot be loaded as configured. Existing data is left unchanged."""


@dataclass(frozen=True)
class LoadConfig:
    """Source location and options for loading dumps.

    With `crlf`, records may end in CRLF. With `strict`, a rejected dump or an unclosed quote fails
    the load instead of only being reported. A source with no valid dumps always fails the load,
    unless `allow_empty` is set.
    """

    source: str
    row_limit: int | None = None
    crlf: bool = False
    strict: bool = False
    allow_empty: bool = False

    def __post_init__(self) -> None:
        if self.row_limit is not None and self.row_limit < 1:
            raise ValueError(f"The row cap must be at least 1, not {self.row_limit}.")

    def settings(self) -> dict:
        """Return the settings that determine which rows a projection contains."""
        return {"source": self.source, "row_limit": self.row_limit, "crlf": self.crlf}

    def made(self, projection: Folder | None) -> bool:
        """Return whether `projection` was built from this source with these settings."""
        return (
            bool(projection)
            and self.settings().items()
            <= (projection.read_json(_LOAD_METADATA_FILE) or {}).items()
        )


def get_projection_row_count(projection: Folder) -> int:
    """Return the row count recorded in a completed projection's metadata."""
    return projection.read_json(_LOAD_METADATA_FILE)["rows_written"]


def _write_problem_report(
    problems: DataFrame, reports: VersionedFolder, label: str
) -> str:
    with reports.writing(label) as version:
        problems.write.json(version.path)
    return version.path


def _warn_or_raise(message: str, should_raise: bool) -> None:
    if should_raise:
        raise DumpsRefused(message)
    logger.warning(message)


@dataclass(frozen=True)
class DumpValidationResult:
    """Header validation status of each dump, with ordered file lists for all dumps and for the accepted ones."""

    load: LoadConfig
    reports: VersionedFolder
    headers: DataFrame
    files: Sequence[Row]
    accepted: Sequence[Row]

    def _inflate(self, files: Sequence[Row], limit: int | None = None) -> DataFrame:
        spark = self.headers.sparkSession
        paths = [file.path for file in files]
        if not paths:
            return dumps.filter_accepted_records(
                create_empty_df(spark, dumps.RECORD_SCHEMA), self.headers
            )
        records = dumps.read_dump(spark, self.load.source, paths, self.load.crlf)
        # limit() only returns the first records reliably when reading a single file.
        records = records.limit(limit + 1) if limit and len(files) == 1 else records
        return write_and_read(dumps.filter_accepted_records(records, self.headers))

    def _leading_records(self, limit: int) -> DataFrame:
        """Return the first `limit` records, decompressing files in order in exponentially growing batches."""
        batches, files, remaining_rows, batch_bytes = (
            [],
            self.accepted,
            limit,
            limit * _BYTES_PER_RECORD,
        )
        while not batches or files and remaining_rows > 0:
            file_count = max(
                1,
                bisect(
                    list(accumulate(file.size_bytes for file in files)), batch_bytes
                ),
            )
            batches.append(self._inflate(files[:file_count], remaining_rows))
            files, remaining_rows, batch_bytes = (
                files[file_count:],
                remaining_rows - batches[-1].count(),
                4 * batch_bytes,
            )
        return (
            materialize(
                head_sample(union_by_name(batches), limit, "dump_file", "record_no")
            )
            if remaining_rows < 0
            else union_by_name(batches)
        )

    def project(self, target: VersionedFolder) -> None:
        """Write the accepted dumps' records, up to the row limit, as a new version of CSV files."""
        config = self.load
        records = (
            self._leading_records(config.row_limit)
            if config.row_limit
            else self._inflate(self.accepted)
        )
        row_count, unclosed_quote_count = records.agg(
            F.count("*"), F.count_if("open_quote")
        ).first()
        if unclosed_quote_count:
            record_text = F.make_valid_utf8(F.col("record_bytes").cast("string")).alias(
                "record"
            )
            report_path = _write_problem_report(
                records.filter("open_quote").select(
                    "dump_file", "record_no", record_text
                ),
                self.reports,
                "quotes",
            )
            _warn_or_raise(
                f"A quote never closes in {unclosed_quote_count} records, which are listed in {report_path}.",
                config.strict,
            )
        raw = dumps.project_columns(
            assign_volumes_by_position(records, "dump_file", "record_no"),
            keep=["volume"],
        )
        with target.writing() as version:
            write_csv_volumes(
                raw,
                self.headers.withColumnRenamed("dump_file", "source_path"),
                version.path,
            )
            version.write_json(
                _LOAD_METADATA_FILE, config.settings() | {"rows_written": row_count}
            )


def validate_dumps(
    spark: SparkSession, config: LoadConfig, reports: VersionedFolder
) -> DumpValidationResult:
    """Validate every dump's header, regardless of the row limit, and list the rejected dumps in `reports`."""
    headers = materialize(dumps.check_headers(spark, config.source, config.crlf))
    # Safe to collect: one row per dump, no more than Spark itself holds on the driver to plan the scan.
    header_results = sorted(
        headers.select("dump_file", "status", "missing_columns", "files").collect()
    )
    accepted_files = [
        file for dump in header_results if dump.status == "ok" for file in dump.files
    ]
    should_raise = config.strict or not (accepted_files or config.allow_empty)
    problems = [
        (
            f"{name} lacks the columns {missing_columns}"
            if missing_columns
            else f"{name} is {status}"
        )
        for name, status, missing_columns, _ in header_results
        if status != "ok"
    ]
    if problems:
        rejected = headers.filter(F.col("status") != "ok").select(
            "dump_file", "status", "missing_columns"
        )
        summary = "; ".join(problems[:_MAX_LISTED_PROBLEMS])
        report_path = _write_problem_report(rejected, reports, "headers")
        _warn_or_raise(
            f"Rejected {len(problems)} of {len(header_results)} dumps, all listed in {report_path}, first: {summary}",
            should_raise,
        )
    elif not header_results:
        _warn_or_raise(f"{config.source} holds no .gz file.", should_raise)
    return DumpValidationResult(
        config,
        reports,
        headers,
        [file for dump in header_results for file in dump.files],
        accepted_files,
    )


def project_dumps(
    spark: SparkSession,
    source: str,
    target: str,
    row_cap: int | None = None,
    force: bool = False,
    **options: bool,
) -> DataFrame:
    """Write the dumps at `source` as raw CSV files under `target`, and return the written rows.

    A completed projection with the same source and settings is reused unless `force` is set; a partial
    one is never used. `options` are passed to `LoadConfig`. Problem reports are written under `_rejected`.
    """
    config = LoadConfig(source, row_cap, **options)
    versions = VersionedFolder(Folder(spark, target))
    validation = validate_dumps(
        spark, config, VersionedFolder(versions.root / "_rejected")
    )
    if force or not config.made(versions.latest()):
        validation.project(versions)
    return read_projected_csv(spark, versions.latest().path)


def build_sample(
    spark: SparkSession,
    source: str,
    target: str,
    n: int = SAMPLE_ROWS,
    overwrite: bool = False,
    **options: bool,
) -> DataFrame:
    """Write the first `n` dump records as raw CSV, and return the stored sample numbered by `sample_no`.

    Unless `overwrite` is set, reuse an existing sample, or raise `FileExistsError` if its source or
    settings differ.
    """
    config = LoadConfig(source, n, **options)
    existing_sample = VersionedFolder(Folder(spark, target)).latest()
    dumps.require_source(spark, source)
    if existing_sample and not (overwrite or config.made(existing_sample)):
        raise FileExistsError(f"{target} holds a sample of another source or size.")
    sample = materialize(project_dumps(spark, source, target, n, overwrite, **options))
    return head_sample(sample, n, "source_path", "record_id")
