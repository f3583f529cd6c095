"""CSV format options and a reader that loads CSV files as unparsed records."""

from __future__ import annotations

import codecs
import re
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewash.functions.sql import quote
from tablewash.workspace import ship_package

# Treat a quoted field as unterminated once its record exceeds this length, to bound memory per task.
_MAX_RECORD_CHARACTERS = 1 << 26
_RECORDS_PER_BATCH = 2000


@dataclass(frozen=True)
class CsvFormat:
    """CSV dialect options, with an optional ``schema`` that declares the columns.

    ``multi_line`` allows line breaks in quoted fields. Without ``header``, columns are matched by position.
    Set ``exported`` for files generated from typed data: a quoted empty field is then an empty string rather
    than null, doubles may use scientific notation or be NaN or infinite, and times may have fractional seconds.
    """

    schema: StructType | None = None
    delimiter: str = ","
    encoding: str = "utf-8"
    multi_line: bool = False
    header: bool = True
    exported: bool = False

    def __post_init__(self) -> None:
        if (
            len(self.delimiter) != 1
            or self.delimiter in '"\r\n'
            or ord(self.delimiter) > 0xFFFF
        ):
            raise ValueError(f"{self.delimiter!r} cannot be a delimiter")
        try:
            object.__setattr__(self, "encoding", codecs.lookup(self.encoding).name)
        except LookupError:
            raise ValueError(f"unknown encoding {self.encoding!r}") from None

    @property
    def delimiter_pattern(self) -> str:
        """Regex matching the delimiter, valid in both Java and Python."""
        return (
            self.delimiter
            if self.delimiter in ",;\t"
            else f"\\u{ord(self.delimiter):04x}"
        )

    @property
    def field_pattern(self) -> str:
        """Regex matching one field. Possessive quantifiers avoid per-character recursion on long fields."""
        return rf'(?>"(?:[^"]++|"")*+"|[^"{self.delimiter_pattern}]*+)'


def read_lines(spark: SparkSession, path: str, form: CsvFormat) -> DataFrame:
    """Read one row per record: ``file``, any partition columns, the raw ``line`` and its in-file sort key ``_place``.

    UTF-8 files with one record per line are splittable. In other files, record boundaries depend on all
    preceding bytes, so each file is streamed through a single task, as in Spark's own multi-line reader.
    """
    text_df = spark.read.text(path, lineSep="\n")
    origin_exprs = [
        "_metadata.file_path AS file",
        *(quote(name) for name in text_df.columns if name != "value"),
    ]
    position_expr = (
        "struct(_metadata.file_block_start, monotonically_increasing_id()) AS _place"
    )
    if form.encoding == "utf-8" and not form.multi_line:
        line_expr = (
            "IF(endswith(value, char(13)), left(value, length(value) - 1), value)"
        )
        return text_df.selectExpr(*origin_exprs, f"{line_expr} AS line", position_expr)

    ship_package(spark)
    fragments_df = text_df.selectExpr(
        f"struct({', '.join(origin_exprs)}) AS origin",
        "binary(value) AS piece",
        position_expr,
    )
    sorted_df = (
        fragments_df.repartition("origin.file")
        .sortWithinPartitions("origin.file", "_place")
        .drop("_place")
    )
    records_df = sorted_df.mapInArrow(
        partial(_assemble_records, form=form), sorted_df.schema
    )
    return records_df.selectExpr(
        "origin.*", "string(piece) AS line", "monotonically_increasing_id() AS _place"
    )


def _assemble_records(
    batches: Iterator[pa.RecordBatch], form: CsvFormat
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    rows = (
        row
        for source in ([first_batch], batches)
        for batch in source
        for row in batch.to_pylist()
    )
    for origin, file_rows in groupby(rows, itemgetter("origin")):
        lines = _decode_lines(map(itemgetter("piece"), file_rows), form.encoding)
        for records in batched(
            _join_quoted_lines(lines, form) if form.multi_line else lines,
            _RECORDS_PER_BATCH,
        ):
            encoded = [
                record.removesuffix("\r").encode(errors="surrogatepass")
                for record in records
            ]
            origins = pa.repeat(
                pa.scalar(origin, first_batch["origin"].type), len(encoded)
            )
            yield pa.record_batch([origins, encoded], schema=first_batch.schema)


def _decode_lines(fragments: Iterable[bytes], encoding: str) -> Iterator[str]:
    """Decode the fragments of a file split on the LF byte (0x0A) into lines.

    Undecodable bytes are replaced with a lone surrogate followed by their hex digits, marking the record as corrupt.
    """
    codecs.register_error(
        "mark",
        lambda error: (
            "\udcff" + error.object[error.start : error.end].hex(),
            error.end,
        ),
    )
    decoder = codecs.getincrementaldecoder(encoding)("mark")
    partial_line = ""
    for index, fragment in enumerate(fragments):
        try:
            decoded = decoder.decode(b"\n" + fragment if index else fragment)
        except UnicodeError:
            decoded = f"\udcff{fragment.hex()}\n"
        *lines, partial_line = (partial_line + decoded).split("\n")
        yield from lines
    yield partial_line + (
        decoder.decode(b"\n", final=True).removesuffix("\n")
        if decoder.getstate()[0]
        else ""
    )


def _join_quoted_lines(lines: Iterator[str], form: CsvFormat) -> Iterator[str]:
    """Join lines spanned by a quoted field into one record. A line with a malformed quote is yielded on its own."""
    leading_fields = f"(?:{form.field_pattern}{form.delimiter_pattern})*+"
    has_open_quote = re.compile(f'{leading_fields}"(?:[^"]++|"")*+').fullmatch
    is_complete_record = re.compile(
        f"{leading_fields}{form.field_pattern}\r?"
    ).fullmatch
    pushback: deque[str] = deque()

    def read_next_line() -> str | None:
        return pushback.popleft() if pushback else next(lines, None)

    for first_line in iter(read_next_line, None):
        record_lines = [first_line]
        record_length = len(first_line)
        if '"' in first_line and has_open_quote(first_line):
            for line in iter(read_next_line, None):
                record_lines.append(line)
                record_length += len(line) + 1
                if record_length > _MAX_RECORD_CHARACTERS or not has_open_quote(
                    f'"{line}'
                ):
                    break
            if not is_complete_record("\n".join(record_lines)):
                pushback.extendleft(reversed(record_lines[1:]))
                record_lines = [first_line]
        yield "\n".join(record_lines)
