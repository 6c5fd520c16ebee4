"""Remove passages that repeat across a corpus, exact to the byte.

A passage repeats when a string of ``span`` bytes also starts elsewhere. In a
suffix array, the suffixes that share their first ``span`` bytes stand side by
side, and the earliest of them is the copy to keep: the others have a longest
previous factor of at least ``span`` bytes. These neighbourhoods are formed
here without sorting every suffix. The strings of a corpus fall into runs that
share their smallest inner gram, so equal strings always meet under the same
gram. Whole runs are compared first, then blocks of 16 strings at the places
where copies begin and end, and single strings only inside blocks that hold
such a place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tessel.llm.common import bytes_of, mix, read, saved, text_blocks

SPAN = 400
GRAM, BLOCK = 32, 16
# Bytes that stand for a word when passages are measured in words, 7 hash bits in each.
WORD_CODE = 6
# Text hashed at once: each byte takes some 150 bytes of arrays on the way.
HASHED_BYTES = 1 << 18

STEP = 0x9E3779B97F4A7C15
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(STEP))


class StringHashes:
    """Hashes of any substrings of a buffer, from sums over its prefixes."""

    def __init__(self, data: np.ndarray):
        factors = np.full(len(data) + 1, STEP, dtype=np.uint64)
        undo = np.full(len(data) + 1, pow(STEP, -1, 1 << 64), dtype=np.uint64)
        factors[0] = undo[0] = 1
        self.undo = np.cumprod(undo)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * np.cumprod(factors)[:-1])])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.undo[start] + (end - start).astype(np.uint64))


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours."""
    n = len(values) - width + 1
    padded = np.concatenate([values, np.full(-len(values) % width, np.iinfo(values.dtype).max, values.dtype)]).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    back = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1:width - 1 + n])


def runs_of(data: np.ndarray, offsets: np.ndarray, span: int) -> dict[str, np.ndarray]:
    """Runs of string starts with the same smallest gram: text number, first start, starts, gram place and two hashes."""
    if len(data) < span:
        return {name: np.zeros(0, np.int64) for name in ("row", "lo", "starts", "gram_at", "outer", "inner")}
    hashes = StringHashes(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = hashes.of(at, at + GRAM)
    # The leftmost of equal grams is the smallest, which only depends on the string.
    gram_at = (smallest((grams >> np.uint64(32) << np.uint64(32)) + at.astype(np.uint64), span - GRAM + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(gram_at)]
    whole = np.arange(len(gram_at)) + span <= offsets[row + 1]
    first = np.flatnonzero(whole & np.concatenate([[True], (gram_at[1:] != gram_at[:-1]) | ~whole[:-1]]))
    last = np.flatnonzero(whole & np.concatenate([(gram_at[1:] != gram_at[:-1]) | ~whole[1:], [True]]))
    start = offsets[row[first]]
    return {"row": row[first], "lo": first - start, "starts": last - first + 1, "gram_at": gram_at[first] - start,
            "outer": grams[gram_at[first]].view(np.int64), "inner": hashes.of(first, last + span).view(np.int64)}


ID = ["doc_id", "copy"]
ID_SCHEMA = "doc_id long, copy long"
RUN_SCHEMA = f"{ID_SCHEMA}, at int, starts int, gram_at int, outer long, inner long"


def settle(rows: DataFrame) -> DataFrame:
    """Compare rows that share ``outer``: ``again`` if an equal ``inner`` exists, ``first`` for its earliest row.

    Rows whose ``outer`` nobody shares are left out. ``open`` marks what a finer
    comparison must look at: where several ``inner`` values meet, one row of each.
    """
    # The totals are written first: a join can split a hot key only if neither side was grouped in the same stage.
    met = saved(rows.groupBy("outer").agg(F.count("*").alias("n"), (F.min("inner") < F.max("inner")).alias("mixed")).where("n > 1").drop("n"), "repeats")
    shared = saved(rows.join(met, "outer"), "repeats")
    place = F.struct("doc_id", "copy", "at")
    equal = saved(shared.groupBy("outer", "inner").agg(F.count("*").alias("n"), F.min(place).alias("earliest")), "repeats")
    first = F.col("earliest") == place
    return saved(shared.join(equal, ["outer", "inner"]).withColumns({"again": F.col("n") > 1, "first": first})
                 .withColumn("open", F.col("mixed") & (~F.col("again") | F.col("first"))).drop("n", "earliest", "mixed", "outer", "inner"), "repeats")


def _batch(columns: dict[str, np.ndarray | pa.Array], schema: str) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    names, types = zip(*(c.split() for c in schema.split(", ")))
    return pa.RecordBatch.from_arrays([columns[n] if isinstance(columns[n], pa.Array) else pa.array(columns[n].astype(np.int64)).cast(kinds[t])
                                       for n, t in zip(names, types)], names=names)


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word of some texts.

    White space parts words. Chinese and Japanese have none, so each of their characters is a word.
    """
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    # These bytes begin the characters from U+3000 to U+9FFF, which take three bytes.
    alone = np.flatnonzero((data >= 0xE3) & (data <= 0xE9))
    border = np.append(blank, True)
    border[np.concatenate([offsets, alone, alone + 3])] = True
    border[1:] |= blank
    starts, borders = np.flatnonzero(border[:-1] & ~blank), np.flatnonzero(border)
    return starts, borders[np.searchsorted(borders, starts, side="right")]


def _coded(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Texts with every word replaced by a code of its hash, and nothing between words."""
    data, offsets = bytes_of(batch)
    starts, ends = words_of(data, offsets)
    codes = (StringHashes(data).of(starts, ends)[:, None] >> np.arange(0, 7 * WORD_CODE, 7, dtype=np.uint64) & np.uint64(127)).astype(np.uint8)
    bounds = (np.searchsorted(starts, offsets) * WORD_CODE).astype(np.int32)
    text = pa.StringArray.from_buffers(batch.num_rows, pa.py_buffer(bounds), pa.py_buffer(codes.tobytes()))
    return batch.set_column(batch.schema.get_field_index("text"), "text", text)


def _compared(batches: Iterator[pa.RecordBatch], words: bool) -> Iterator[pa.RecordBatch]:
    """Texts in blocks, as they are or with ``words`` as codes of their words."""
    blocks = text_blocks(batches, limit=HASHED_BYTES)
    return map(_coded, blocks) if words else blocks


def _runs(span: int, words: bool):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _compared(batches, words):
            runs = runs_of(*bytes_of(batch), span)
            ids = {c: batch.column(c).to_numpy()[runs["row"]] for c in ID}
            yield _batch({**ids, **runs, "at": runs["lo"]}, RUN_SCHEMA)

    return find


def _surroundings(span: int, words: bool):
    """The bytes of each listed run, with up to a block more on both sides."""
    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _compared(batches, words):
            data, offsets = bytes_of(batch)
            runs = batch.column("runs")
            row = np.repeat(np.arange(batch.num_rows), runs.value_lengths().to_numpy())
            fields = dict(zip(("at", "starts", "gram_at"), (f.to_numpy() for f in runs.flatten().flatten())))
            begin = np.maximum(fields["at"] - BLOCK, 0)
            end = np.minimum(fields["at"] + fields["starts"] - 1 + span + BLOCK, np.diff(offsets)[row])
            ids = {c: batch.column(c).to_numpy()[row] for c in ID}
            shift = offsets[row]
            near = pa.array([data[a:b].tobytes() for a, b in zip(begin + shift, end + shift)], pa.binary())
            yield _batch({**ids, **fields, "begin": begin, "near": near}, f"{ID_SCHEMA}, at int, starts int, gram_at int, begin int, near binary")

    return take


def _blocks(span: int):
    """Blocks of 16 string starts, counted from the run's gram: hashes of what all strings share and of all they cover."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, "near", HASHED_BYTES):
            data, offsets = bytes_of(batch, "near")
            hashes = StringHashes(data)
            lo, starts, gram_at, begin = (batch.column(c).to_numpy().astype(np.int64) for c in ("at", "starts", "gram_at", "begin"))
            low, high = (gram_at - lo - starts + 1) // BLOCK, (gram_at - lo) // BLOCK
            count = high - low + 1
            run = np.repeat(np.arange(batch.num_rows), count)
            block = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count) + low[run]
            last = gram_at[run] - BLOCK * block
            at = last - begin[run] + offsets[run]
            core = hashes.of(at, at + span - BLOCK + 1)
            inside = (at - BLOCK + 1 >= offsets[run]) & (at + span <= offsets[run + 1])
            full = hashes.of(np.where(inside, at - BLOCK + 1, at), np.where(inside, at + span, at))
            ids = {c: batch.column(c).to_numpy()[run] for c in ID}
            # A block that the text's end cuts short equals no other.
            alone = mix(ids["copy"].view(np.uint64) + mix(ids["doc_id"].view(np.uint64)) + last.astype(np.uint64))
            yield _batch({**ids, "at": last, "run": lo[run], "outer": mix(core + block.astype(np.uint64)).view(np.int64),
                          "inner": np.where(inside, full, alone).view(np.int64)}, f"{ID_SCHEMA}, at int, run int, outer long, inner long")

    return cut


def _strings(span: int):
    """Every single string that starts in the listed blocks."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, "near", HASHED_BYTES):
            data, offsets = bytes_of(batch, "near")
            hashes = StringHashes(data)
            lo, starts, begin, last = (batch.column(c).to_numpy().astype(np.int64) for c in ("at", "starts", "begin", "last"))
            from_, to = np.maximum(lo, last - BLOCK + 1), np.minimum(lo + starts - 1, last)
            count = to - from_ + 1
            row = np.repeat(np.arange(batch.num_rows), count)
            start = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + from_[row]
            at = start - begin[row] + offsets[row]
            ids = {c: batch.column(c).to_numpy()[row] for c in ID}
            yield _batch({**ids, "at": start, "outer": hashes.of(at, at + span).view(np.int64),
                          "inner": hashes.of(at, at + span // 2).view(np.int64)}, f"{ID_SCHEMA}, at int, outer long, inner long")

    return cut


def _identified(documents: DataFrame) -> DataFrame:
    """Rows are told apart by id and a hash of the text."""
    return documents.withColumn("copy", F.xxhash64(F.coalesce("text", F.lit(""))))


def repeated_ranges(texts: DataFrame, span: int = SPAN, keep_first: bool = True, words: bool = False) -> DataFrame:
    """Byte ranges covered by strings of ``span`` bytes that also start elsewhere in the corpus.

    ``texts`` has ``doc_id``, ``copy`` and ``text``. Returns ``doc_id``, ``copy`` (a hash of the text) and ``ranges``, a list of
    (``start``, ``end``) that may overlap, for documents that have any. With
    ``keep_first``, the earliest copy by ``doc_id`` and place is left out. With
    ``words``, texts are compared, and ranges counted, in codes of ``WORD_CODE`` bytes a word.
    """
    runs = settle(saved(texts.mapInArrow(_runs(span, words), RUN_SCHEMA), "repeats"))
    listed = runs.where("open").groupBy(*ID).agg(F.collect_set(F.struct("at", "starts", "gram_at")).alias("runs"))
    near = saved(texts.join(listed, ID).mapInArrow(
        _surroundings(span, words), f"{ID_SCHEMA}, at int, starts int, gram_at int, begin int, near binary"), "repeats")
    blocks = settle(saved(near.mapInArrow(_blocks(span), f"{ID_SCHEMA}, at int, run int, outer long, inner long"), "repeats"))
    places = blocks.where("open").select(*ID, F.col("run").alias("at"), F.col("at").alias("last")).distinct()
    strings = settle(saved(near.join(places, [*ID, "at"]).mapInArrow(_strings(span), f"{ID_SCHEMA}, at int, outer long, inner long"), "repeats"))
    found = [runs.where("again").select(*ID, "first", F.col("at").alias("start"), (F.col("at") + F.col("starts") - 1 + span).alias("end")),
             blocks.where("again").select(*ID, "first", (F.col("at") - BLOCK + 1).alias("start"), (F.col("at") + span).alias("end")),
             strings.where("again").select(*ID, "first", F.col("at").alias("start"), (F.col("at") + span).alias("end"))]
    ranges = found[0].union(found[1]).union(found[2])
    if keep_first:
        ranges = ranges.where("not first")
    return ranges.groupBy(*ID).agg(F.collect_set(F.struct("start", "end")).alias("ranges"))


def merged(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Overlapping and touching ranges as one."""
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.concatenate([[True], starts[1:] > ends[:-1]]))
    return list(zip(starts[new].tolist(), ends[np.append(new[1:] - 1, len(ends) - 1)].tolist()))


def whole_characters(text: bytes, start: int, end: int) -> tuple[int, int]:
    """The range without the parts of UTF-8 characters at its edges."""
    while start < end and text[start] & 0xC0 == 0x80:
        start += 1
    while start < end < len(text) and text[end] & 0xC0 == 0x80:
        end -= 1
    return start, end


def cut_repeats(documents: DataFrame, span: int = SPAN, keep_first: bool = True, characters: bool = False,
                words: int | None = None) -> DataFrame:
    """Add ``spans``, the removed byte ranges, and ``kept``, the remaining bytes, to documents with ``doc_id`` and ``text``.

    One row out per row in. Strings are judged on the input, not on what is
    left, and never reach across documents. With ``characters``, no UTF-8
    character is cut apart, so ``kept`` is text again. Null and short texts have no spans.
    With ``words``, strings of that many whole words are compared instead of
    ``span`` bytes, whatever white space parts them.
    Of equal rows, each counts as a copy of the other, and ``keep_first`` keeps
    them all. Input columns named ``spans``, ``kept`` or ``copy`` are replaced.
    """
    documents = documents.drop("spans", "kept", "copy")
    texts = _identified(documents).select(*ID, "text")
    ranges = repeated_ranges(texts, words * WORD_CODE if words else span, keep_first, bool(words))
    joined = _identified(documents).join(ranges, ID, "left").drop("copy")
    pair = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    names = documents.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            data, offsets = bytes_of(batch)
            spans, kept = [], []
            ranges = batch.column("ranges")
            values = [f.to_numpy() for f in ranges.values.flatten()] if len(ranges.values) else []
            valid, bounds = ranges.is_valid().to_pylist(), ranges.offsets.to_pylist()
            for i in range(batch.num_rows):
                text = data[offsets[i]:offsets[i + 1]].tobytes()
                gone = merged(*(v[bounds[i]:bounds[i + 1]] for v in values)) if valid[i] else []
                if words and gone:
                    first, end = words_of(data[offsets[i]:offsets[i + 1]], np.zeros(1, np.int64))
                    gone = [(int(first[-(-a // WORD_CODE)]), int(end[b // WORD_CODE - 1])) for a, b in gone]
                if characters:
                    gone = [whole_characters(text, a, b) for a, b in gone]
                spans.append([{"start": a, "end": b} for a, b in gone])
                kept.append(b"".join(text[a:b] for a, b in zip([0, *[b for _, b in gone]], [*[a for a, _ in gone], len(text)])))
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(spans, pa.list_(pair)), pa.array(kept, pa.binary())],
                                             names=[*names, "spans", "kept"])

    spans = documents.sparkSession.createDataFrame([], "spans array<struct<start:int,end:int>>").schema[0]
    return joined.mapInArrow(cut, StructType([*documents.schema, spans, StructField("kept", BinaryType())]))


def removed_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document without any string of 400 bytes that also starts elsewhere."""
    cut = cut_repeats(read(spark, root, "documents").select("doc_id", "text"), keep_first=False)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
