"""Fill-in-the-middle training text: documents cut in three and put together in another order.

A model that reads a prefix and a suffix before the middle learns to fill gaps.  Each text is cut at two
characters drawn from its id and written as ``<P>prefix<S>suffix<M>middle`` (form ``psm``) or
``<S>suffix<P>prefix<M>middle`` (``spm``); a share of the texts stays as it is (``plain``).

A document travels as pieces of bounded length, keyed by the document and the piece's position in the
output.  Pieces are dealt out by document and sorted, so a task reads every output from front to back
and never holds more than a piece of it.  Restoring works the same way: the output is split at its marks
while it streams by, and its parts are sorted back into their first order where they are.

Texts that are empty or hold a mark stay plain, so every output can be read back.  Null texts count as
empty.  Draws depend on the id alone (a null id draws like an empty one); rows repeated in the input,
with or without an id, each give a result of their own.  Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.arrow_rows import batches_of, rows_of
from llm.tables import share_code

PREFIX, MIDDLE, SUFFIX = range(3)  # parts of a text in their first order
ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
HEAD = -1  # sorts before all parts


@dataclass(frozen=True)
class FillSettings:
    """``changed_percent`` of the texts are rearranged, ``suffix_first_percent`` of these as ``spm``."""

    seed: int = 1
    changed_percent: int = 90
    suffix_first_percent: int = 20
    marks: tuple[str, str, str] = ("<P>", "<M>", "<S>")  # of prefix, middle and suffix
    piece_chars: int = 1 << 16


def arrangement(id_text: str, text: str, settings: FillSettings) -> tuple[str, int, int]:
    """Form of a document's output, and where its prefix and its middle end."""
    digest = hashlib.sha256(f"{settings.seed}:{id_text}".encode()).hexdigest()
    first, second, change, order = (int(digest[at:at + 8], 16) for at in (0, 8, 16, 24))
    if not text or change % 100 >= settings.changed_percent or any(mark in text for mark in settings.marks):
        return "plain", 0, 0
    low, high = sorted((first % (len(text) + 1), second % (len(text) + 1)))
    return "spm" if order % 100 < settings.suffix_first_percent else "psm", low, high


def output_pieces(text: str, form: str, low: int, high: int, settings: FillSettings) -> Iterator[str]:
    parts = (text[:low], text[low:high], text[high:])
    for mark, part in [(settings.marks[i], parts[i]) for i in ORDERS[form]] if form in ORDERS else [("", text)]:
        for at in range(0, max(len(part), 1), settings.piece_chars):
            yield (mark if at == 0 else "") + part[at:at + settings.piece_chars]


def restored_parts(pieces: Iterable[bytes], form: str, marks: tuple[bytes, ...]) -> Iterator[tuple[int, bytes]]:
    """Split an output at its marks, wherever its pieces were cut: (part, text), in output order."""
    if form not in ORDERS:
        for piece in pieces:
            yield PREFIX, piece
        return
    part, coming, held = PREFIX, list(ORDERS[form]), b""
    for piece in pieces:
        held += piece
        while coming and (at := held.find(marks[coming[0]])) >= 0:
            yield part, held[:at]
            held, part = held[at + len(marks[coming[0]]):], coming.pop(0)
        # The end of a piece may be the beginning of a mark.
        open_end = max((k for k in range(1, len(marks[coming[0]])) if held.endswith(marks[coming[0]][:k])), default=0) if coming else 0
        yield part, held[:len(held) - open_end]
        held = held[len(held) - open_end:]
    yield part, held


def arrange(docs: DataFrame, settings: FillSettings = FillSettings(), id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The training text in pieces: ``row`` and ``copy`` tell documents apart, ``position`` orders the
    pieces of one, and ``piece`` is UTF-8.  The first piece of a document also has its ``id``, ``form``,
    ``n_chars``, ``prefix_chars`` and ``middle_chars`` (null when plain).

    All pieces of a document are in one partition, in order.
    """
    share_code(docs.sparkSession)
    # Rows are dealt out by their content, so a repeated task sends its pieces to the same place again.
    texts = docs.select(F.xxhash64(id_column, text_column).alias("row"), F.monotonically_increasing_id().alias("copy"),
                        F.col(id_column).alias("id"), F.coalesce(F.col(id_column).cast("string"), F.lit("")).alias("id_text"),
                        F.col(text_column).cast("binary").alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schema = pa.schema([("row", pa.int64()), ("copy", pa.int64()), ("position", pa.int32()), ("piece", pa.binary()),
                                ("id", batch.schema.field("id").type), ("form", pa.string()),
                                *((name, pa.int64()) for name in ("n_chars", "prefix_chars", "middle_chars"))])

            def pieces() -> Iterator[tuple]:
                for row, copy, own_id, id_text, data in rows_of([batch], "row", "copy", "id", "id_text", "text"):
                    text = (data or b"").decode("utf-8", "surrogateescape")
                    form, low, high = arrangement(id_text, text, settings)
                    about = (own_id, form, len(text), *((low, high - low) if form in ORDERS else (None, None)))
                    for position, piece in enumerate(output_pieces(text, form, low, high, settings)):
                        yield row, copy, position, piece.encode("utf-8", "surrogateescape"), *(about if position == 0 else [None] * 5)

            yield from batches_of(pieces(), schema, sized=3)

    pieces = texts.mapInArrow(cut, f"row long, copy long, position int, piece binary, id {texts.schema['id'].dataType.simpleString()},"
                                   " form string, n_chars long, prefix_chars long, middle_chars long")
    return pieces.repartition("row").sortWithinPartitions("row", "copy", "position")


def training_texts(pieces: DataFrame) -> DataFrame:
    """One row per document: ``id``, ``form`` and the whole training ``text``."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([first.schema.field("id"), first.schema.field("form"), ("text", pa.binary())])
        stream = rows_of(_with_first(first, batches), "row", "copy", "piece", "id", "form")

        def texts() -> Iterator[tuple]:
            for _, group in groupby(stream, key=itemgetter(0, 1)):
                _, _, piece, own_id, form = next(group)
                yield own_id, form, b"".join([piece, *(later[2] for later in group)])

        yield from batches_of(texts(), schema, sized=2)

    joined = pieces.mapInArrow(join, f"id {pieces.schema['id'].dataType.simpleString()}, form string, text binary")
    return joined.withColumn("text", F.col("text").cast("string"))


def _with_first(first: pa.RecordBatch, others: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from others


def digests(pieces: DataFrame, settings: FillSettings = FillSettings()) -> DataFrame:
    """One row per document: ``id``, ``form``, ``n_chars``, ``prefix_chars``, ``middle_chars``,
    ``output_sha256`` and ``restored_sha256``, the digest of the text rebuilt from the output."""
    marks = tuple(mark.encode() for mark in settings.marks)
    id_type = pieces.schema["id"].dataType.simpleString()
    about = f"id {id_type}, form string, n_chars long, prefix_chars long, middle_chars long, output_sha256 string"
    names = ("id", "form", "n_chars", "prefix_chars", "middle_chars")

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([("row", pa.int64()), ("copy", pa.int64()), ("part", pa.int32()), ("position", pa.int32()), ("piece", pa.binary()),
                            *(first.schema.field(name) for name in names), ("output_sha256", pa.string())])

        def parts() -> Iterator[tuple]:
            stream = rows_of(_with_first(first, batches), "row", "copy", "piece", *names)
            for (row, copy), group in groupby(stream, key=itemgetter(0, 1)):
                opening = next(group)
                digest = hashlib.sha256()

                def output() -> Iterator[bytes]:
                    for piece in _pieces(opening, group):
                        digest.update(piece)
                        yield piece

                for position, (part, text) in enumerate(restored_parts(output(), opening[4], marks)):
                    if text:
                        yield row, copy, part, position, text, *[None] * 6
                yield row, copy, HEAD, 0, None, *opening[3:], digest.hexdigest()

        yield from batches_of(parts(), schema, sized=4)

    def digest_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([*(first.schema.field(name) for name in (*names, "output_sha256")), ("restored_sha256", pa.string())])

        def documents() -> Iterator[tuple]:
            stream = rows_of(_with_first(first, batches), "row", "copy", "piece", *names, "output_sha256")
            for _, group in groupby(stream, key=itemgetter(0, 1)):
                head, digest = next(group), hashlib.sha256()
                for later in group:
                    digest.update(later[2])
                yield *head[3:], digest.hexdigest()

        yield from batches_of(documents(), schema, sized=6)

    parts = pieces.mapInArrow(restore, f"row long, copy long, part int, position int, piece binary, {about}")
    return parts.sortWithinPartitions("row", "copy", "part", "position").mapInArrow(digest_again, f"{about}, restored_sha256 string")


def _pieces(opening: tuple, others: Iterable[tuple]) -> Iterator[bytes]:
    yield opening[2]
    for other in others:
        yield other[2]
