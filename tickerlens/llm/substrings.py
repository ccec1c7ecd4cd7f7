"""Remove every byte string of some length that a document with a smaller id has too.

All places in all texts where such a string can start are sorted as suffixes,
so that equal strings stand side by side. No machine sorts all of them: suffixes
are dealt into buckets by the least hash among the byte groups that their first
bytes hold. Equal strings meet in one bucket, and neighbouring suffixes mostly
share one, so their text travels once. Buckets are sorted one at a time.

Copies make suffixes agree for long stretches. A bucket is sorted by the first
``PERIOD`` bytes only, in the order of a hash, as only neighbours matter. For longer ties the places that a difference cover picks
are ranked beforehand: for any two places there is a step below ``PERIOD`` that
leads from both to ranked ones, and these ranks tell the order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.llm.hashing import mixed, run_hashes, slices
from tickerlens.llm.tables import read
from tickerlens.operators.shipping import ship_package

LENGTH = 50
#: Buckets are chosen by groups of so many bytes.
GROUP = 16
#: Each bucket gets the suffixes of about so many bytes of text.
BUCKET_BYTES = 2 << 20
#: Runs of suffixes are packed together for so many bytes of text, and found in parts of it, which bounds the memory of a task.
SLICE_BYTES = 8 << 20
PART_BYTES = 1 << 20
#: Texts meet the places found in them in groups of about so many bytes.
GROUP_BYTES = 8 << 20
PERIOD = 16
#: Every difference modulo 16 is that of two of these.
COVER = np.array([0, 1, 2, 5, 8])


HELD = np.isin(np.arange(PERIOD), COVER)
#: For two remainders the least step that takes both into the cover.
STEPS = np.array([[next(s for s in range(PERIOD) if HELD[(i + s) % PERIOD] and HELD[(j + s) % PERIOD]) for j in range(PERIOD)]
                  for i in range(PERIOD)])
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def words_at(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as a number that sorts like them; zeros follow the text."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    return np.ndarray(len(text), ">u8", padded, strides=(1,)).astype(np.uint64)


def ranked(words: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    """The rank of the ``8 * size`` bytes at each place; equal bytes have equal ranks."""
    rank, open_ = np.zeros(len(places), np.int64), np.arange(len(places))
    for i in range(size):
        key = words[np.minimum(places[open_] + 8 * i, len(words) - 1)]
        order = np.lexsort((key, rank[open_])) if i else np.argsort(key)
        before, key = rank[open_][order], key[order]
        new = np.append(True, (before[1:] != before[:-1]) | (key[1:] != key[:-1]))
        first = np.flatnonzero(new)
        # Ranks count the places before, so a refined group stays between its neighbours.
        start = np.flatnonzero(np.append(True, before[1:] != before[:-1]))
        within = first - start[np.searchsorted(start, first, "right") - 1]
        rank[open_[order]] = np.repeat(before[first] + within, np.diff(np.append(first, len(order))))
        alone = np.diff(np.append(first, len(order))) == 1
        open_ = open_[order[np.repeat(~alone, np.diff(np.append(first, len(order))))]]
        if not len(open_):
            break
    return rank


def sorted_suffixes(text: np.ndarray, places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Bring the suffixes of ``text`` that start at ``places`` into an order in which equal first ``length`` bytes stand together.

    Returns the ordered places and whether each differs from the one before it in these bytes.
    """
    words, depth = words_at(text), -(-length // 8)
    # A hash of the first bytes, with the place in its lower bits, sorts faster than the bytes and their places.
    bits = np.uint64(int(len(text)).bit_length())
    names = words[places] * _FACTOR
    names ^= names >> np.uint64(32)
    names += words[places + PERIOD - 8]
    names *= _FACTOR
    names = np.sort(names >> bits << bits | places.astype(np.uint64))
    places = (names & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    names >>= bits
    tied = np.zeros(len(places), bool)
    tied[1:] = names[1:] == names[:-1]
    fresh = ~tied
    tied[:-1] |= tied[1:]
    at = np.flatnonzero(tied)
    if len(at):
        # Where different bytes have the same hash, the bytes decide.
        members, opens = places[at], fresh[at]
        parts = words[members], words[members + PERIOD - 8]
        differ = np.append(False, (parts[0][1:] != parts[0][:-1]) | (parts[1][1:] != parts[1][:-1]))
        if (differ & ~opens).any():
            members = members[np.lexsort((parts[1], parts[0], names[at]))]
            parts = words[members], words[members + PERIOD - 8]
            differ = np.append(False, (parts[0][1:] != parts[0][:-1]) | (parts[1][1:] != parts[1][:-1]))
        opens = np.flatnonzero(opens | differ)
        group = np.repeat(opens, np.diff(np.append(opens, len(at))))
        near = np.zeros(len(text) + PERIOD, bool)
        near[members] = True
        for step in (1, 2, 4, 8):
            near[step:] |= near[:-step].copy()
        sample = np.flatnonzero(near[:len(text)])
        sample = sample[HELD[sample % PERIOD]]
        cover = np.zeros(len(text) + PERIOD, np.int64)
        cover[sample] = ranked(words, sample, depth)
        left = np.arange(len(at))
        # Each group is split by its middle member into those before it, like it and after it.
        while len(left):
            groups = np.flatnonzero(np.append(True, group[left][1:] != group[left][:-1]))
            sizes = np.diff(np.append(groups, len(left)))
            pivot = np.repeat(members[left][groups + sizes // 2], sizes)
            step = STEPS[members[left] % PERIOD, pivot % PERIOD]
            side = np.sign(cover[members[left] + step] - cover[pivot + step])
            turn = np.lexsort((side, group[left]))
            members[left], side = members[left][turn], side[turn]
            opens = np.append(True, (group[left][1:] != group[left][:-1]) | (side[1:] != side[:-1]))
            start = np.flatnonzero(opens)
            sizes = np.diff(np.append(start, len(left)))
            # A group is named by the place of its first member among all.
            group[left] = np.repeat(left[start], sizes)
            left = left[(side != 0) & np.repeat(sizes > 1, sizes)]
        places[at] = members
        same = np.ones(len(at) - 1, bool)
        for i in [*range(0, length - 8, 8), length - 8]:
            same &= words[members[1:] + i] == words[members[:-1] + i]
        fresh[at] = np.append(True, ~same | (np.diff(at) > 1))
    return places, fresh


def segments(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring suffixes with the same bucket value: value, first place, end of their text, a hash of it, and the row."""
    inside = np.zeros(len(data) + 1, np.int64)
    long = np.diff(offsets) >= length
    inside[offsets[:-1][long]] += 1
    np.subtract.at(inside, offsets[1:][long] - length + 1, 1)
    inside = np.cumsum(inside)[:max(len(data) - length + 1, 0)] > 0
    if not inside.any():
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none, none.astype(np.uint64), none
    words = words_at(data)
    groups = words[:len(data) - GROUP + 1] * _FACTOR
    groups ^= groups >> np.uint64(32)
    groups += words[GROUP - 8:len(data) - 7]
    groups *= _FACTOR
    least, span, width = groups, 1, length - GROUP + 1
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    least = np.minimum(least[:len(least) - (width - span)], least[width - span:])
    change = np.append(True, (least[1:] != least[:-1]) | ~inside[:-1])
    start = np.flatnonzero(inside & change)
    last = np.flatnonzero(inside & np.append(change[1:] | ~inside[1:], True))
    return least[start], start, last + length, run_hashes(groups, start, last + width), np.searchsorted(offsets, start, "right") - 1


def segments_by_part(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """``segments`` of many texts, found for about PART_BYTES of them at a time."""
    found, row = [], 0
    while row < len(offsets) - 1:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + PART_BYTES, "right")) - 1)
        at = offsets[row]
        value, start, end, content, of = segments(data[at:offsets[stop]], offsets[row:stop + 1] - at, length)
        found.append((value, start + at, end + at, content, of + row))
        row = stop
    return tuple(np.concatenate(column) for column in zip(*found))


def _pack(values: np.ndarray | bytes) -> bytes:
    """Compressed bytes; of numbers all first bytes come first, then all second ones, as those resemble each other."""
    if isinstance(values, np.ndarray):
        values = values.view(np.uint8).reshape(len(values), -1).T.tobytes()
    return pa.Codec("zstd", compression_level=3).compress(values, asbytes=True)


def _unpack(value: bytes, kind: type, count: int) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(value, count * width, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, count).T).view(kind).reshape(count)


DEALT = "bucket long, n long, n_bytes long, doc_id binary, start binary, size binary, text binary"
PLACES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])


def text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0


def repeated_places(docs: DataFrame, length: int = LENGTH, bucket_bytes: int = BUCKET_BYTES, n_bytes: int | None = None) -> DataFrame:
    """Where documents hold byte strings of ``length`` that start in a document with a smaller id too.

    Columns doc_id, start and end (bytes). Places may overlap and repeat.
    ``n_bytes`` is the size of all texts, if the caller knows it.
    """
    ship_package()
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    buckets = (text_bytes(texts) if n_bytes is None else n_bytes) // bucket_bytes + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in slices(batch.column(1), SLICE_BYTES):
                value, start, end, content, row = segments_by_part(data, offsets, length)
                if not len(value):
                    continue
                ids = batch.column(0).to_numpy()[low:high]
                doc = ids[row]
                order = np.lexsort((doc, content))
                opens = np.flatnonzero(np.append(True, content[order][1:] != content[order][:-1]))
                first = np.repeat(doc[order[opens]], np.diff(np.append(opens, len(order))))
                later = np.zeros(len(doc), bool)
                later[order] = doc[order] > first
                # Runs that an earlier document in this slice has are settled; a bucket below 0 only passes them on.
                bucket = np.where(later, -1 - row % 64, (mixed(value) % np.uint64(buckets)).astype(np.int64))
                order = np.lexsort((start, doc, bucket))
                cuts = np.flatnonzero(np.append(True, bucket[order][1:] != bucket[order][:-1])).tolist() + [len(order)]
                place = start - offsets[row]
                rows, whole = [], data.tobytes()
                for i, j in zip(cuts, cuts[1:]):
                    part = order[i:j]
                    size = end[part] - start[part]
                    settled = bucket[part[0]] < 0
                    text = b"" if settled else _pack(
                        b"".join([whole[a:b] for a, b in zip(start[part].tolist(), end[part].tolist())]))
                    rows.append((int(bucket[part[0]]), j - i, int(size.sum()), _pack(np.diff(doc[part], prepend=0)), _pack(place[part]), _pack(size.astype(np.int32)), text))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 3 + [pa.binary()] * 4)],
                    ["bucket", "n", "n_bytes", "doc_id", "start", "size", "text"])

    def find(bucket: pa.Table) -> pa.Table:
        rows = bucket.to_pylist()
        doc = np.concatenate([np.cumsum(_unpack(r["doc_id"], np.int64, r["n"])) for r in rows])
        place = np.concatenate([_unpack(r["start"], np.int64, r["n"]) for r in rows])
        size = np.concatenate([_unpack(r["size"], np.int32, r["n"]) for r in rows]).astype(np.int64)
        if rows[0]["bucket"] < 0:
            return pa.Table.from_arrays([pa.array(doc), pa.array(place), pa.array(place + size)], schema=PLACES)
        text = np.concatenate([_unpack(r["text"], np.uint8, r["n_bytes"]) for r in rows])
        begin = np.cumsum(size) - size
        many = size - length + 1
        owner = np.repeat(np.arange(len(size)), many)
        suffixes = np.arange(len(owner)) - np.repeat(np.cumsum(many) - many, many) + begin[owner]
        of = np.repeat(np.arange(len(size)), size)
        suffixes, fresh = sorted_suffixes(text, suffixes, length)
        opens = np.flatnonzero(fresh)
        ids = doc[of[suffixes]]
        first = np.repeat(np.minimum.reduceat(ids, opens), np.diff(np.append(opens, len(ids))))
        gone = np.zeros(len(text) + 1, bool)
        gone[suffixes[first < ids]] = True
        # Neighbouring suffixes of one run that go form one place.
        start = np.flatnonzero(gone[:-1] & np.append(True, ~gone[:-2] | (of[1:] != of[:-1])))
        last = np.flatnonzero(gone[:-1] & (~gone[1:] | np.append(of[1:] != of[:-1], True)))
        run = of[start]
        shift = place[run] - begin[run]
        return pa.Table.from_arrays([pa.array(doc[run]), pa.array(start + shift), pa.array(last + shift + length)], schema=PLACES)

    return texts.mapInArrow(deal, DEALT).groupBy("bucket").applyInArrow(find, "doc_id long, start long, end long")


def without_repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every document without the bytes of strings that a document with a smaller id has.

    Columns doc_id, n_bytes, kept (the bytes that stay; they may cut characters)
    and removed (start and end of each run of removed bytes). A null text is
    empty. Rows that repeat a doc_id count as one document, and what is found in
    one of them is removed from all; a row without doc_id stays whole.
    """
    ship_package()
    n_bytes = text_bytes(docs)
    groups = n_bytes // GROUP_BYTES + 1
    # Rows without doc_id have no places and go anywhere.
    group = lambda key: F.pmod(F.xxhash64(key), F.lit(groups)).alias("part")
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))
    texts = texts.select(group(F.coalesce("doc_id", F.monotonically_increasing_id())), "doc_id", "text")
    places = repeated_places(docs, length, n_bytes=n_bytes).select(group(F.col("doc_id")), "doc_id", "start", "end")
    return texts.mapInArrow(_packed_texts, PACKED).groupBy("part").cogroup(places.groupBy("part")).applyInArrow(
        _cut, "doc_id long, n_bytes long, kept binary, removed array<struct<start long, end long>>")


PACKED = "part long, doc_id array<long>, size array<long>, text binary"
KEPT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("kept", pa.binary()),
                  ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])


def _packed_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of a batch that go to the same group in one compressed row, which takes less room in a shuffle."""
    schema = pa.schema([("part", pa.int64()), ("doc_id", pa.list_(pa.int64())), ("size", pa.list_(pa.int64())), ("text", pa.binary())])
    for batch in batches:
        part = batch.column(0).to_numpy()
        order = np.argsort(part, kind="stable")
        rows = []
        for members in np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(order) else []:
            texts = batch.column(2).take(pa.array(members)).to_pylist()
            rows.append({"part": int(part[members[0]]), "doc_id": batch.column(1).take(pa.array(members)).to_pylist(),
                         "size": list(map(len, texts)), "text": _pack(b"".join(texts))})
        yield pa.RecordBatch.from_pylist(rows, schema)


def _cut(packed: pa.Table, places: pa.Table) -> pa.Table:
    """Each text of a group without the places found in it."""
    doc, start, end = (places.column(c).to_numpy() for c in ("doc_id", "start", "end"))
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    ids, sizes, kept, removed = [], [], [], []
    for row in packed.select(["doc_id", "size", "text"]).to_pylist():
        texts, at = pa.decompress(row["text"], sum(row["size"]), codec="zstd", asbytes=True), 0
        for doc_id, size in zip(row["doc_id"], row["size"]):
            text, at = texts[at:at + size], at + size
            first, last = (0, 0) if doc_id is None else (np.searchsorted(doc, doc_id, side) for side in ("left", "right"))
            runs, parts, done = [], [], 0
            if first < last:
                begin, reach = start[first:last], np.minimum(np.maximum.accumulate(end[first:last]), size)
                opens = np.append(True, begin[1:] > reach[:-1])
                for i, j in zip(begin[opens].tolist(), reach[np.append(opens[1:], True)].tolist()):
                    if i < j:
                        runs.append({"start": i, "end": j})
                        parts.append(text[done:i])
                        done = j
            ids.append(doc_id)
            sizes.append(size)
            kept.append(b"".join([*parts, text[done:]]))
            removed.append(runs)
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip((ids, sizes, kept, removed), KEPT.types)], schema=KEPT)


def document_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 50 bytes that an earlier one has."""
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return without_repeated_strings(read(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", size.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
