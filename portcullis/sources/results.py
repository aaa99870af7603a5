"""Read and write daily results as CSV files at ``site/report/yyyy-MM-dd/name.csv``."""

import json
import logging
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    desc,
    element_at,
    isnotnull,
    lit,
    raise_error,
    split,
    struct,
    to_csv,
    when,
)

from portcullis.functions.times import date_to_day
from portcullis.operators.lineage import checkpoint
from portcullis.operators.ranking import ascending
from portcullis.sources.folders import Folder, map_concurrently
from portcullis.sources.frames import literal_frame
from portcullis.sources.scopes import SCOPE_COLUMNS, Scope, parse_day

logger = logging.getLogger(__name__)

RESULT_KEY = (*SCOPE_COLUMNS, "result")

# Standard CSV: quotes are doubled, whitespace is preserved, and both nulls and empty strings are
# written as empty fields.
_CSV_DIALECT = {
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSS",
    "timeZone": "UTC",
}
_COPIES_FOLDER = "result-rows"
_DAY_FOLDER_GLOB = "[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]"


@dataclass(frozen=True)
class ResultSpec:
    """A result definition: its parent report, name and file schema."""

    report: str
    name: str
    schema: str

    @property
    def types(self) -> dict[str, str]:
        """The data type of each column, in file order."""
        return dict(field.split() for field in self.schema.split(","))


class ResultFile(NamedTuple):
    """The output file of one result for one site and day."""

    scope: Scope
    result: ResultSpec

    @property
    def key(self) -> tuple[str, str, str]:
        """The ``site``, ``day`` and ``result`` column values for this file."""
        return *self.scope.key, self.result.name

    @property
    def path(self) -> str:
        """The path of the CSV file, relative to the results root."""
        return f"{self._folder}/{self.result.name}.csv"

    @property
    def receipt_path(self) -> str:
        """The path of the commit record that marks the file as complete."""
        return f"{self._folder}/_{self.result.name}.json"

    @property
    def _folder(self) -> str:
        return f"{self.scope.site}/{self.result.report}/{self.scope.date.isoformat()}"


class CommitRecord(NamedTuple):
    """Metadata for a committed result file.

    ``revision`` is the revision of the day's merged deliveries, if the file includes any. ``copy``
    names the directory of its lossless Parquet copy, and is ``None`` for externally written files.
    """

    num_rows: int
    revision: str | None = None
    copy: str | None = None


def result_files(
    scopes: Iterable[Scope], specs: Sequence[ResultSpec]
) -> list[ResultFile]:
    """Return a ``ResultFile`` for every combination of scope and result spec."""
    return [ResultFile(scope, spec) for scope in scopes for spec in specs]


class ResultStore:
    """A store for result files under one root directory.

    Every result has a bounded row count, so each is a single file. Executors write the files to a
    staging directory. Each is then renamed into place, followed by its commit record. A file is
    only committed once that record exists, so a run can be safely interrupted at any point.

    CSV cannot distinguish nulls from empty strings, so each run also writes one Parquet copy.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, root)

    def pending(self, files: Sequence[ResultFile]) -> list[ResultFile]:
        """Return the files that are missing or uncommitted."""
        exists = self.folder.exists
        commit_flags = map_concurrently(
            lambda f: exists(f.receipt_path) and exists(f.path), files
        )
        return [
            file for file, is_committed in zip(files, commit_flags) if not is_committed
        ]

    def receipts(self, files: Sequence[ResultFile]) -> dict[ResultFile, CommitRecord]:
        """Read the commit records for the given files, skipping pending files."""
        committed = list(set(files) - set(self.pending(files)))
        texts = map_concurrently(
            self.folder.read_text, [file.receipt_path for file in committed]
        )
        return {
            file: CommitRecord(**json.loads(text))
            for file, text in zip(committed, texts)
        }

    def stored_scopes(self, report: str, sites: Iterable[str]) -> list[Scope]:
        """List the scopes of the given sites that have a directory for the report."""
        return [
            Scope(site, parse_day(path.rpartition("/")[2]))
            for site in sites
            for path in self.folder.glob(f"{site}/{report}/{_DAY_FOLDER_GLOB}")
        ]

    def write(
        self,
        df: DataFrame,
        files: Sequence[ResultFile],
        revisions: Mapping[Scope, str] | None = None,
    ) -> dict[ResultFile, CommitRecord]:
        """Write or overwrite the files in one Spark job and return their commit records.

        ``df`` must contain ``site``, ``day``, ``result`` and the columns of every result.
        It is evaluated once. An empty result produces a header-only file.
        """
        if not files:
            return {}
        copy_id = uuid.uuid4().hex
        copy_path = self.folder.path(f"{_COPIES_FOLDER}/{copy_id}")
        df.write.parquet(copy_path)
        df = self.spark.read.schema(df.schema).parquet(copy_path)
        with self.folder.staging() as staging_dir:
            observation = Observation()
            lines_df = self._csv_lines(df, files, observation)
            lines_df.write.partitionBy("file").text(
                self.folder.path(f"{staging_dir}/csv"), "none"
            )
            commits = {
                files[idx]: CommitRecord(
                    num_rows, (revisions or {}).get(files[idx].scope), copy_id
                )
                for idx, num_rows in sorted(observation.get["sizes"])
            }

            def commit_file(idx: int) -> None:
                (staged_path,) = self.folder.glob(
                    f"{staging_dir}/csv/file={idx}/part-*"
                )
                self.folder.publish(staged_path, files[idx].path)
                self._finish(files[idx], commits[files[idx]], staging_dir)

            map_concurrently(commit_file, range(len(files)))
        return commits

    def read(self, spec: ResultSpec, scopes: Sequence[Scope]) -> DataFrame:
        """Read a result's CSV files, deriving ``site`` and ``day`` (yyyy-MM-dd) from their paths.

        CSV cannot distinguish nulls from empty strings, so both are read as empty strings. The
        read fails on missing or uncommitted files, rows with too few fields and non-integer counts.
        """
        files = result_files(scopes, [spec])
        if missing := self.pending(files):
            raise FileNotFoundError(
                f"{self.folder.path(missing[0].path)} is missing or unfinished"
            )
        return self._parsed(spec, files)

    def exact_rows(
        self, commits: Mapping[ResultFile, CommitRecord], schema: str
    ) -> DataFrame:
        """Read committed files from their lossless Parquet copies, keyed by site, day and result.

        ``schema`` lists the non-key columns; those absent from a result are null. Files without a
        Parquet copy fall back to CSV.
        """
        schema = f"site string, day string, result string, {schema}"
        df = literal_frame(self.spark, [], schema)
        copies = [
            (*file.key, commit.copy) for file, commit in commits.items() if commit.copy
        ]
        if copies:
            keys_df = literal_frame(
                self.spark,
                copies,
                "site string, day string, result string, copy string",
            )
            paths = sorted(
                {self.folder.path(f"{_COPIES_FOLDER}/{copy}") for *_, copy in copies}
            )
            df = (
                self.spark.read.schema(schema)
                .parquet(*paths)
                .withColumn("copy", element_at(split("_metadata.file_path", "/"), -2))
                .join(broadcast(keys_df), keys_df.columns, "left_semi")
                .drop("copy")
            )
        external_files = [file for file, commit in commits.items() if not commit.copy]
        for spec in dict.fromkeys(file.result for file in external_files):
            csv_df = self._parsed(
                spec, [file for file in external_files if file.result == spec]
            )
            keyed_df = csv_df.withColumns(
                {"day": date_to_day("day"), "result": lit(spec.name)}
            )
            df = df.unionByName(keyed_df, allowMissingColumns=True)
        return df

    def adopt(
        self, spec: ResultSpec, sites: Iterable[str]
    ) -> dict[ResultFile, CommitRecord]:
        """Create commit records for result files written by another tool in the same layout.

        All files are validated first. None is committed if any has a bad header or malformed row.
        """
        pending_files = self.pending(
            result_files(self.stored_scopes(spec.report, sites), [spec])
        )
        files = [file for file in pending_files if self.folder.exists(file.path)]
        df = checkpoint(self._parsed(spec, files))
        counts = {
            (site, day): n
            for site, day, n in df.groupBy(*SCOPE_COLUMNS).count().collect()
        }
        commits = {
            file: CommitRecord(
                counts.get((file.scope.site, file.scope.date.isoformat()), 0)
            )
            for file in files
        }
        with self.folder.staging() as staging_dir:
            map_concurrently(
                lambda file: self._finish(file, commits[file], staging_dir), files
            )
        return commits

    def _finish(self, file: ResultFile, commit: CommitRecord, staging_dir: str) -> None:
        staged_path = f"{staging_dir}/{uuid.uuid4().hex}.json"
        self.folder.write_text(staged_path, json.dumps(commit._asdict()))
        self.folder.publish(staged_path, file.receipt_path)
        logger.info("stored %s with %d rows", file.path, commit.num_rows)

    def _parsed(self, spec: ResultSpec, files: Sequence[ResultFile]) -> DataFrame:
        schema = spec.schema.replace("array<string>", "string")
        if not files:
            return literal_frame(self.spark, [], f"site string, day string, {schema}")
        csv_df = self.spark.read.options(**_CSV_DIALECT).csv(
            [self.folder.path(file.path) for file in files],
            schema,
            header=True,
            enforceSchema=False,
            multiLine=True,
            lineSep="\n",
            mode="FAILFAST",
            # The default is NUL, which makes the reader drop NUL characters next to a quote.
            charToEscapeQuoteEscaping='"',
        )
        path_parts = split("_metadata.file_path", "/")
        return csv_df.select(
            element_at(path_parts, -4).alias("site"),
            element_at(path_parts, -2).alias("day"),
            *(
                _read_field(name, dtype).alias(name)
                for name, dtype in spec.types.items()
            ),
        )

    def _csv_lines(
        self, df: DataFrame, files: Sequence[ResultFile], observation: Observation
    ) -> DataFrame:
        """Build the CSV lines for each file index: the header, then rows by descending count.

        ``observation`` collects the ``sizes`` metric: the index and row count of each file.
        """
        headers_df = literal_frame(
            self.spark,
            [
                (*file.key, idx, ",".join(file.result.types))
                for idx, file in enumerate(files)
            ],
            "site string, day string, result string, file int, header string",
        )
        records_df = df.join(broadcast(headers_df.drop("header")), list(RESULT_KEY))
        line = coalesce(
            "header",
            *(
                when(col("result") == spec.name, _csv_record(spec))
                for spec in dict.fromkeys(file.result for file in files)
            ),
        )
        sort_keys = ascending([name for name in df.columns if name not in RESULT_KEY])
        if "num_requests" in df.columns:
            sort_keys.insert(0, desc("num_requests"))
        file_row_count = when(isnotnull("header"), struct("file", "num_rows"))
        return (
            records_df.unionByName(headers_df, allowMissingColumns=True)
            .repartition(
                min(len(files), self.spark.sparkContext.defaultParallelism), "file"
            )
            .withColumn("num_rows", count("*").over(Window.partitionBy("file")) - 1)
            .observe(observation, collect_set(file_row_count).alias("sizes"))
            .sortWithinPartitions("file", col("header").isNull(), *sort_keys)
            .select("file", line.alias("line"))
        )


def read_result_history(
    store: ResultStore, spec: ResultSpec, sites: Iterable[str]
) -> DataFrame:
    """Read a result across all stored days for the given sites.

    A day with an empty result yields one row in which only ``site`` and ``day`` are non-null.
    """
    scopes = store.stored_scopes(spec.report, sites)
    days = [(site, date.isoformat()) for site, date in scopes]
    days_df = literal_frame(store.spark, days, "site string, day string")
    return days_df.join(store.read(spec, scopes), list(SCOPE_COLUMNS), "left")


def _csv_record(spec: ResultSpec) -> Column:
    fields = [
        col(name).cast("string") if dtype.startswith("array") else col(name)
        for name, dtype in spec.types.items()
    ]
    record = to_csv(struct(*fields), _CSV_DIALECT)
    if len(fields) > 1:
        return record
    # Quote blank values in single-column files, or readers would skip them as empty lines.
    text = coalesce(fields[0].cast("string"), lit(""))
    return when(text.rlike(r"\S"), record).otherwise(concat(lit('"'), text, lit('"')))


def _read_field(name: str, dtype: str) -> Column:
    if name == "num_requests":
        error_message = concat(
            lit("a row lacks its count in "), col("_metadata.file_path")
        )
        return coalesce(name, raise_error(error_message))
    if dtype.startswith("array"):
        return split(btrim(name, lit("[]")), ", ")
    return coalesce(name, lit("")) if dtype == "string" else col(name)
