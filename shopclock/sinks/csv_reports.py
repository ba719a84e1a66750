"""CSV reports that round-trip losslessly.

A report is a directory of part files, each with a header, written by the executors. Quoting follows
RFC 4180. Leading and trailing whitespace is preserved, a null is an empty field, and an empty string is ``""``.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class CsvReport:
    """The path and schema of a written report."""

    path: str
    schema: StructType

    def read(self, spark: SparkSession) -> DataFrame:
        # With the default nullValue (the empty string), Spark would read "" as null too.
        null_sentinel = uuid.uuid4().hex
        reader = spark.read.schema(self.schema).options(
            **_CSV_OPTIONS, multiLine=True, nullValue=null_sentinel
        )
        return reader.csv(self.path)


def write_csv(rows: DataFrame, path: str) -> CsvReport:
    """Write ``rows`` as a CSV report at ``path``, overwriting any existing or partial output."""
    rows.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
    return CsvReport(path, rows.schema)
