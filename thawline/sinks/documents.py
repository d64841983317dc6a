"""Writers for human-readable output: one named file per gage, series, winter or event.

Spark's built-in writers cannot set a file name, prepend comment lines or write an image. Here Spark formats, shuffles
and sorts the lines, and each task streams its partition into files. File names and contents depend only on the data,
so task retries after an executor loss are idempotent.
"""

from __future__ import annotations

import itertools
import posixpath
import re
import string
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thawline.sinks.locations import Location

_UNSAFE_CHARS = re.compile(r"[^a-z0-9_-]|\A_")
_NEEDS_QUOTES = r'[,"#\x00-\x20]'
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def encode_name_part(field: str, value: object) -> str:
    """Percent-encode a value for use in a file name, preventing path traversal and name collisions.

    An underscore delimits the site in a file name, so it is encoded in ``site_no``. An empty string becomes ``%``.
    """
    encoded = (
        _UNSAFE_CHARS.sub(
            lambda match: "".join(f"%{byte:02X}" for byte in match[0].encode()),
            str(value),
        )
        or "%"
    )
    return encoded.replace("_", "%5F") if field == "site_no" else encoded


def file_name(template: str, fields: Mapping[str, object]) -> str:
    return template.format_map(
        {field: encode_name_part(field, value) for field, value in fields.items()}
    )


class TaskFolder:
    """An executor-side writer for an output folder, identified by its fully qualified path."""

    def __init__(self, folder: str):
        scheme, _, path = folder.partition(":")
        if scheme == "file":
            self._file_system = fs.LocalFileSystem()
            self._root = path
        else:
            self._file_system, self._root = fs.FileSystem.from_uri(
                f"{_ARROW_SCHEMES.get(scheme, scheme)}:{path}"
            )

    def write(self, name: str, chunks: Iterable[bytes | pa.Buffer]) -> None:
        """Write to a hidden temporary file, then rename it, so that task attempts never share an open file."""
        target_path = f"{self._root}/{name}"
        parent_dir = posixpath.dirname(target_path)
        temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
        self._file_system.create_dir(parent_dir)
        with self._file_system.open_output_stream(
            temp_path, compression=None
        ) as stream:
            for chunk in chunks:
                stream.write(chunk)
        self._file_system.move(temp_path, target_path)


def _fields(template: str) -> list[str]:
    return list(
        dict.fromkeys(
            field for _, field, _, _ in string.Formatter().parse(template) if field
        )
    )


def _concat_text_by_key(
    batches: Iterator[pa.RecordBatch], fields: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Group each sorted batch by ``fields``, concatenating ``text`` and taking other columns from the first row."""
    for batch in filter(len, batches):
        key_changed = np.zeros(len(batch) - 1, dtype=bool)
        for field in fields:
            key_changed |= pc.not_equal(batch[field][1:], batch[field][:-1]).to_numpy(
                zero_copy_only=False
            )
        offsets = np.concatenate(([0], np.flatnonzero(key_changed) + 1, [len(batch)]))
        texts = pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, batch["text"]),
            pa.scalar("", batch["text"].type),
        )
        yield batch.drop_columns("text").take(offsets[:-1]).append_column("text", texts)


def _iter_text_chunks(
    batches: Iterator[pa.RecordBatch], fields: Sequence[str]
) -> Iterator[tuple[dict, pa.Buffer]]:
    for batch in _concat_text_by_key(batches, fields):
        yield from zip(
            batch.select(fields).to_pylist(),
            (text.as_buffer() for text in batch["text"]),
        )


def write_documents(
    df: DataFrame,
    folder: str,
    name: str,
    text: Column,
    order: Sequence[str] = (),
    head: str = "",
    sliced_by: str | None = None,
    in_order: bool = False,
    parts: Mapping[str, Column] | None = None,
) -> None:
    """Write one file per distinct ``name``: the header ``head``, then each row's ``text``, sorted by ``order``.

    ``name`` and ``head`` are format strings over non-null columns, such as ``{site_no}/{series_type}.txt``. ``parts``
    are intermediate columns that ``text`` reuses; they are computed once, after the rows are sorted.

    For arbitrarily large files, set ``sliced_by`` to a column that splits each file into contiguous slices of the sort
    order. Each slice must lie within one partition of ``df``. Slices are then sorted and formatted before the shuffle,
    and the writer task only concatenates their bytes. Set ``in_order`` if each slice is already sorted and contiguous.
    """
    location = Location(df.sparkSession, folder)
    location.make_folder()
    output_dir = location.qualified()
    file_keys = _fields(name)
    fields = _fields(name + head)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_folder = TaskFolder(output_dir)
        for values, group in itertools.groupby(
            _iter_text_chunks(batches, fields), key=itemgetter(0)
        ):
            header_values = {
                field: " ".join(str(value).splitlines())
                for field, value in values.items()
            }
            chunks = itertools.chain(
                [head.format_map(header_values).encode()], map(itemgetter(1), group)
            )
            task_folder.write(file_name(name, values), chunks)
        return iter(())

    def format_lines(sorted_df: DataFrame, *columns: str) -> DataFrame:
        return sorted_df.withColumns(dict(parts or {})).select(
            *columns, F.coalesce(text, F.lit("")).alias("text")
        )

    def repartition_and_sort(unsorted_df: DataFrame) -> DataFrame:
        return unsorted_df.repartition(*file_keys).sortWithinPartitions(
            *file_keys, *order
        )

    if sliced_by:
        sorted_df = (
            df if in_order else df.sortWithinPartitions(*file_keys, sliced_by, *order)
        )
        lines_df = format_lines(sorted_df, *fields, sliced_by, *order)
        chunks_df = lines_df.mapInArrow(
            partial(_concat_text_by_key, fields=[*fields, sliced_by]), lines_df.schema
        )
        lines_df = repartition_and_sort(chunks_df).select(*fields, "text")
    else:
        lines_df = format_lines(repartition_and_sort(df), *fields)
    lines_df.mapInArrow(write_partition, "unused int").write.format("noop").mode(
        "append"
    ).save()


def escape_csv_field(text: Column) -> Column:
    """Escape free text as a CSV field, quoting it if a reader would split it, trim it or parse it as a comment.

    Records must stay on one line so that files can be read in parallel. Text with a line break is therefore URL-encoded
    and quoted; ``unescape_csv_field`` detects this case because the quoted content would not otherwise need quotes.
    """
    escaped = F.when(text.rlike("[\r\n]"), F.url_encode(text)).otherwise(
        F.replace(text, F.lit('"'), F.lit('""'))
    )
    return F.when(
        text.rlike(_NEEDS_QUOTES), F.concat(F.lit('"'), escaped, F.lit('"'))
    ).otherwise(text)


def unescape_csv_field(field: Column) -> Column:
    """Recover the original text from a field produced by ``escape_csv_field``."""
    unquoted = F.substring(field, 2, F.length(field) - 2)
    unescaped = F.when(
        unquoted.rlike(_NEEDS_QUOTES), F.replace(unquoted, F.lit('""'), F.lit('"'))
    )
    return F.when(
        field.startswith('"'), unescaped.otherwise(F.try_url_decode(unquoted))
    ).otherwise(field)


def write_csv(
    df: DataFrame,
    folder: str,
    name: str,
    columns: Mapping[str, Column],
    order: Sequence[str],
    comments: str = "",
    sliced_by: str | None = None,
    in_order: bool = False,
) -> None:
    """Write named CSV files. ``columns`` maps header names to fields; escape free text with ``escape_csv_field``."""
    fields = [
        F.coalesce(column.cast("string"), F.lit("")) for column in columns.values()
    ]
    line = F.concat(F.concat_ws(",", *fields), F.lit("\n"))
    write_documents(
        df,
        folder,
        name,
        line,
        order,
        f"{comments}{','.join(columns)}\n",
        sliced_by,
        in_order,
    )
