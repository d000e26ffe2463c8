"""The CSV dialect shared by source files and exports."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Field values treated as null in source files, whether or not they are quoted.
NULL_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
_OPEN_QUOTE_PATTERN = '"(?:[^"]++|"")*+'


@dataclass(frozen=True)
class CsvDialect:
    """CSV format with a header row and optionally double-quoted fields. Embedded quotes are escaped by doubling."""

    separator: str = ";"
    encoding: str = "cp850"
    null_words: Sequence[str] = NULL_TOKENS

    def options(self, spark: SparkSession) -> dict[str, object]:
        """Return Spark CSV reader and writer options that preserve field values exactly."""
        enable_java_charsets(spark)
        return {
            "header": True,
            "sep": self.separator,
            "encoding": self.encoding,
            "escape": '"',
            "multiLine": True,
            "emptyValue": "",
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }

    def decode(self, spark: SparkSession, content: Column) -> Column:
        """Decode a binary column using this dialect's encoding."""
        enable_java_charsets(spark)
        return F.decode(content, self.encoding)

    def records(self, text: Column) -> Column:
        """Split a file's full text into records, skipping empty lines."""
        pattern = rf"({self._field}(?:{self._separator}{self._field})*+)(?:\r?\n|\r?\z)"
        return F.array_remove(F.regexp_extract_all(text, F.lit(pattern)), "")

    def fields(self, record: Column) -> Column:
        """Split a record into fields without unquoting them. A trailing CR is stripped as part of the line ending."""
        stripped = F.when(
            record.endswith("\r"), F.substring(record, 1, F.length(record) - 1)
        ).otherwise(record)
        quote_aware_fields = F.regexp_extract_all(
            F.concat(stripped, F.lit(self.separator)),
            F.lit(f"({self._field}){self._separator}"),
        )
        return F.when(record.contains('"'), quote_aware_fields).otherwise(
            F.split(stripped, self._separator)
        )

    def ends_inside_quotes(self, text: Column) -> Column:
        """Check whether text starting at a record boundary ends inside an unterminated quoted field."""
        return text.rlike(
            rf"\A(?:{self._field}{self._separator})*+{_OPEN_QUOTE_PATTERN}\z"
        )

    @property
    def _separator(self) -> str:
        return re.escape(self.separator)

    @property
    def _field(self) -> str:
        """Regex for one field. Only a leading quote starts quoting, and possessive quantifiers prevent backtracking."""
        return rf'(?:{_OPEN_QUOTE_PATTERN}"?+)?+(?:[^{self._separator}\r\n]++|\r(?!\n|\z))*+'

    def value_of(self, field: Column) -> Column:
        """Return a source field's text, or null if it is empty or one of ``null_words``."""
        return F.when(~field.isin("", *self.null_words), field)


SHOP_DIALECT = CsvDialect()


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes. Text after the closing quote is preserved."""
    quoted_text, trailing_text = (
        F.regexp_extract(field, r'(?s)\A"((?:[^"]++|"")*+)"?+(.*)', group)
        for group in (1, 2)
    )
    return F.when(
        field.startswith('"'),
        F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), trailing_text),
    ).otherwise(field)


def enable_java_charsets(spark: SparkSession) -> None:
    """Enable all Java charsets for the session. The setting is not restored because plans are evaluated lazily."""
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
