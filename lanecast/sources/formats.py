"""Input and output file formats."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrameReader, SparkSession

from lanecast.sources import files


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format with its write and read options."""

    name: str
    write_options: dict[str, str] = field(default_factory=dict)
    read_options: dict[str, str] = field(default_factory=dict)

    def reader(self, spark: SparkSession) -> DataFrameReader:
        return spark.read.format(self.name).options(**self.read_options)


def _csv_format(header: bool, **read_options: str) -> FileFormat:
    """Build an RFC 4180 CSV format that round-trips strings: null is an empty field, and an empty string is `""`."""
    dialect = {"header": str(header).lower(), "encoding": "UTF-8", "escape": '"'}
    whitespace_options = {
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    # Spark reads any field equal to `nullValue` as null, quoted or not. A Unicode noncharacter sentinel preserves `""`.
    null_options = {"nullValue": "\ufdd0\ufdd1"}
    return FileFormat(
        "csv",
        dialect | whitespace_options,
        dialect | null_options | {"multiLine": "true"} | read_options,
    )


PARQUET = FileFormat("parquet")
CSV = _csv_format(header=True, lineSep="\n")
HEADERLESS_CSV = _csv_format(header=False, lineSep="\n")
# CSV that may come from external tools, with LF or CRLF line endings.
EXTERNAL_CSV = _csv_format(header=True)


def detect_format(spark: SparkSession, path: str) -> FileFormat | None:
    """Infer Parquet or CSV with a header from the first data file's extension. Return None if there is no data file."""
    if files.is_file(spark, path):
        return PARQUET if path.endswith(".parquet") else EXTERNAL_CSV
    visible_names = (
        name
        for name in files.list_names(spark, path)
        if not name.startswith(("_", "."))
    )
    return next(
        filter(
            None, (detect_format(spark, f"{path}/{name}") for name in visible_names)
        ),
        None,
    )
