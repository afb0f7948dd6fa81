"""Read and write song CSV files in a dialect that preserves values on a round trip.

Spark's default dialect splits records at quoted newlines, escapes with backslashes and trims
values, all of which corrupt lyrics. One limitation is inherent in CSV: an empty string is read
back as null.

A corpus written by this module is read with Spark's CSV reader. All other files may have been
edited, so they are validated by :mod:`csv_records`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from versewood.errors import SourceError
from versewood.settings import CORPUS_COLUMNS
from versewood.sources import files
from versewood.sources.csv_records import ParsedFiles, RawFiles, field
from versewood.sources.versions import SUCCESS_MARKER, Version, VersionedOutput

CORPUS_SCHEMA = ", ".join(f"{name} string" for name in CORPUS_COLUMNS)

_CSV_OPTIONS = {
    "header": True,
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Cap the file size: multiline CSV files are not splittable, so each is read by a single task.
_RECORDS_PER_FILE = 100_000


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    infer_types: bool = False,
    folder: str | None = None,
) -> DataFrame:
    """Read a CSV file or directory. Columns are strings unless a schema is given or inferred.

    Parsed records are materialized in the new directory ``folder``, which defaults to a path
    under the shared directory.

    Raises:
        SourceError: A file is malformed (see :class:`ParsedFiles`) or has a mismatched header.
    """
    folder = folder or files.new_work_dir(spark, "csv")
    parsed = ParsedFiles.parse(RawFiles.read(spark, path, lit(path)), folder)
    column_names = _disambiguate_column_names(_get_common_header(parsed.files))
    columns = (
        field(position).alias(name) for position, name in enumerate(column_names)
    )
    untyped_df = parsed.records_of(parsed.files).select(*columns)
    if schema:
        return untyped_df.select(
            *(col(f.name).cast(f.dataType) for f in StructType.fromDDL(schema))
        )
    if infer_types and column_names:
        write_csv(untyped_df, f"{folder}/regular")
        return read_written(spark, f"{folder}/regular", infer_types=True)
    return untyped_df


def _get_common_header(files_df: DataFrame) -> list[str]:
    first_file = files_df.orderBy(col("flaw").isNull(), "file").first()
    if first_file is None:
        return []
    if first_file.flaw:
        raise SourceError(f"{first_file.file} cannot be read: {first_file.flaw}")
    if mismatch := files_df.filter(col("header") != lit(first_file.header)).first():
        raise SourceError(
            f"CSV header does not conform to the others in {mismatch.file}"
        )
    return first_file.header


def _disambiguate_column_names(header: list[str]) -> list[str]:
    """Make column names unique ignoring case, preferring the lowercase name on a collision."""
    column_names = [f"_c{position}" for position in range(len(header))]
    seen = {""}
    for position, name in sorted(
        enumerate(header), key=lambda entry: not entry[1].islower()
    ):
        if name.lower() not in seen:
            seen.add(name.lower())
            column_names[position] = name
    return column_names


def require_source(spark: SparkSession, name: str, path: str) -> None:
    """Raise a ``SourceError`` naming the source if its path does not exist."""
    if not files.exists(spark, path):
        raise SourceError(f"Source {name!r} was not found at {path}")


def read_source(
    spark: SparkSession, name: str, path: str, infer_types: bool = False
) -> DataFrame:
    """Read a named song source. Columns are strings unless ``infer_types`` is set."""
    require_source(spark, name, path)
    try:
        return read_csv(spark, path, infer_types=infer_types)
    except SourceError as exc:
        raise SourceError(f"Source {name!r}: {exc}") from exc


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory of CSV files, each with a header."""
    df.write.option("maxRecordsPerFile", _RECORDS_PER_FILE).csv(path, **_CSV_OPTIONS)


def read_written(
    spark: SparkSession, path: str, schema: str | None = None, infer_types: bool = False
) -> DataFrame:
    """Read a directory written by :func:`write_csv`."""
    return spark.read.csv(
        path,
        schema,
        multiLine=True,
        enforceSchema=False,
        inferSchema=infer_types,
        **_CSV_OPTIONS,
    )


def write_corpus(corpus_df: DataFrame, path: str) -> Version:
    """Write a corpus as a new CSV version, superseding any earlier one at ``path``."""
    output = VersionedOutput(corpus_df.sparkSession, path)
    return output.publish(lambda folder: write_csv(corpus_df, folder))


def find_corpus(spark: SparkSession, path: str) -> str | None:
    """Return the location of the committed corpus at ``path``, or None if there is none.

    An externally written corpus is accepted if it is a single file or a directory with a
    ``_SUCCESS`` marker.
    """
    if files.is_file(spark, path):
        return path
    latest = VersionedOutput(spark, path).latest()
    if latest:
        return latest.path
    return path if files.exists(spark, f"{path}/{SUCCESS_MARKER}") else None


def read_corpus(
    spark: SparkSession, path: str, schema: str | None = None, infer_types: bool = False
) -> DataFrame:
    """Read the committed corpus at ``path``, resolving column types as in :func:`read_csv`."""
    location = find_corpus(spark, path)
    if location is None:
        raise SourceError(f"There is no finished corpus at {path}")
    read_fn = read_csv if location == path else read_written
    return read_fn(spark, location, schema, infer_types)
