"""CSV exports at fixed paths, for reporting tools that are configured with a static location."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from beatledger.sources.storage import StoragePath

_COLUMNS_FILE = "_columns.json"
_UNUSED = "_unused"
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class CsvExport:
    """A folder of UTF-8 CSV files with a header and RFC 4180 quoting, in which strings round-trip losslessly.

    Null is written as an empty field, and the empty string as a pair of quotes.
    """

    def __init__(self, folder: StoragePath, name: str):
        self.path = folder / name
        self._unused = folder / _UNUSED

    def replace(self, df: DataFrame) -> None:
        """Write to a staging folder, then swap it with the export. Readers never see a mix of old and new files.

        Raises ``FileExistsError``, leaving the target untouched, if it exists but is not an export.
        """
        target_exists = self.path.exists()
        if target_exists and not (self.path / _COLUMNS_FILE).exists():
            raise FileExistsError(f"{self.path} exists, and is not an export")
        staging_path = self._unused / uuid.uuid4().hex
        df.write.options(**_CSV_OPTIONS).csv(str(staging_path))
        (staging_path / _COLUMNS_FILE).write_bytes(df.schema.json().encode())
        if target_exists:
            self.path.rename(self._unused / uuid.uuid4().hex)
        staging_path.rename(self.path)

    def read(self) -> DataFrame:
        """Read the export using the schema it was written with."""
        schema = StructType.fromJson(
            json.loads((self.path / _COLUMNS_FILE).read_text())
        )
        # Use a nullValue that never occurs in the data; otherwise Spark also reads quoted empty strings as null.
        reader = self.path.spark.read.options(
            **_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
        )
        return reader.schema(schema).csv(str(self.path))


def list_unused_exports(folder: StoragePath) -> list[str]:
    """List the exports in a folder that were replaced or left incomplete by an interrupted job."""
    return [str(folder / _UNUSED / name) for name in (folder / _UNUSED).children()]
