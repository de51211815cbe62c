"""Token ids of a corpus in succinct shard files that can be searched without unpacking.

Documents are tokenised in ascending id order and their ids stored as wavelet
matrices: one bit plane per bit of a token id, each with running counts, so a
single shard answers which token stands at a position, how often a token
occurs and where.  Shards are rows of a Parquet table, written and read by
Spark wherever its files live.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclekit.llm.words import SPACED, Words, word_chunks
from cyclekit.sources.sinks import write_new_table

RANK_BLOCK = 512  # bits between two stored running counts
TOGETHER = 200  # pieces that the tokenizer sees as one text


class WaveletMatrix:
    """A sequence of token ids as bit planes with rank and select."""

    def __init__(self, length: int, planes: list[np.ndarray], counts: list[np.ndarray]):
        self.length, self.planes, self.counts = length, planes, counts
        self.zeros = [length - int(c[-1]) for c in counts]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        planes, counts = [], []
        levels = max(1, int(ids.max(initial=0)).bit_length())
        ids = ids.astype(np.uint16 if levels <= 16 else np.uint32)
        for level in reversed(range(levels)):
            bits = (ids >> level) & 1 == 1
            padded = np.zeros(-(-len(ids) // RANK_BLOCK) * RANK_BLOCK, dtype=bool)
            padded[:len(ids)] = bits
            planes.append(np.packbits(padded))
            sums = padded.reshape(-1, RANK_BLOCK).sum(axis=1, dtype=np.uint32)
            counts.append(np.concatenate(([0], np.cumsum(sums))).astype("<u4"))
            ids = np.concatenate((ids[~bits], ids[bits]))
        return cls(len(ids), planes, counts)

    def to_bytes(self) -> bytes:
        body = b"".join(p.tobytes() + c.tobytes() for p, c in zip(self.planes, self.counts, strict=True))
        return struct.pack("<QQI", self.length, len(body), len(self.planes)) + pa.compress(body, "zstd", asbytes=True)

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        length, size, levels = struct.unpack_from("<QQI", data)
        body = pa.decompress(data[20:], size, "zstd", asbytes=True)
        blocks = -(-length // RANK_BLOCK)
        plane, step = blocks * RANK_BLOCK // 8, blocks * RANK_BLOCK // 8 + 4 * (blocks + 1)
        return cls(length, [np.frombuffer(body, np.uint8, plane, i * step) for i in range(levels)],
                   [np.frombuffer(body, "<u4", blocks + 1, i * step + plane) for i in range(levels)])

    def _ones(self, level: int, end: int) -> int:
        """Set bits before position ``end`` of a plane."""
        block = end // RANK_BLOCK
        rest = np.unpackbits(self.planes[level][block * RANK_BLOCK // 8:-(-end // 8)])
        return int(self.counts[level][block]) + int(rest[:end - block * RANK_BLOCK].sum())

    def __getitem__(self, i: int) -> int:
        value = 0
        for level, plane in enumerate(self.planes):
            bit = plane[i // 8] >> (7 - i % 8) & 1
            ones = self._ones(level, i)
            i = self.zeros[level] + ones if bit else i - ones
            value = value << 1 | int(bit)
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the token's occurrences before ``end`` stand below the last plane."""
        first = 0
        if token >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            a, b = self._ones(level, first), self._ones(level, end)
            if token >> (len(self.planes) - 1 - level) & 1:
                first, end = self.zeros[level] + a, self.zeros[level] + b
            else:
                first, end = first - a, end - b
        return first, end

    def rank(self, token: int, end: int | None = None) -> int:
        """How often the token occurs before position ``end`` (default: anywhere)."""
        first, last = self._range(token, self.length if end is None else end)
        return last - first

    def select(self, token: int, k: int) -> int:
        """The position of the token's occurrence number k, from 0."""
        first, last = self._range(token, self.length)
        if not 0 <= k < last - first:
            raise IndexError(f"token {token} has no occurrence {k}")
        i = first + k
        for level in reversed(range(len(self.planes))):
            one = i >= self.zeros[level]
            k = i - self.zeros[level] if one else i
            # the last block that begins with at most k such bits, then the bit itself
            starts = self.counts[level].astype(np.int64)
            if not one:
                starts = np.arange(len(starts)) * RANK_BLOCK - starts
            block = int(np.searchsorted(starts, k, "right")) - 1
            bits = np.unpackbits(self.planes[level][block * RANK_BLOCK // 8:(block + 1) * RANK_BLOCK // 8])
            i = block * RANK_BLOCK + int(np.flatnonzero(bits == one)[k - starts[block]])
        return i

    def to_array(self) -> np.ndarray:
        """All token ids in order."""
        ids = np.zeros(self.length, dtype="<u4")
        for level in reversed(range(len(self.planes))):
            bits = np.unpackbits(self.planes[level], count=self.length).view(bool)
            before = np.empty_like(ids)
            before[~bits] = ids[:self.zeros[level]]
            before[bits] = ids[self.zeros[level]:] | (1 << (len(self.planes) - 1 - level))
            ids = before
        return ids


class PieceEncoder:
    """Token ids of white-space separated pieces; the tokenizer sees each new piece once.

    The tokenizer must drop white space and never join across it.  Pieces are
    known by a 64-bit hash; up to ``most`` of them are remembered.
    """

    def __init__(self, path: str, most: int = 2_000_000):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # one task, one core
        self.tokenizer, self.most = Tokenizer.from_file(path), most
        # ids that end a run of letters or of other characters, if the tokenizer tells them apart
        suffix = json.loads(self.tokenizer.to_str())["model"].get("end_of_word_suffix")
        vocabulary = self.tokenizer.get_vocab()
        self.ends_run = np.zeros(max(vocabulary.values(), default=0) + 1, dtype=bool)
        self.ends_run[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.starts, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, "<u4")

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(found.ids, dtype="<u4") for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _tokenise(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the pieces data[starts:ends] and how many each has.

        Letters with stops after them are one run or two.  Many such pieces go
        to the tokenizer as one text, which costs half, and are told apart by the
        ends of runs.  Some letters fall into more runs, never fewer; if the
        number of runs is not the expected one, the pieces are taken singly.
        """
        runs = _latin_runs(*_joined(data, starts, ends))
        others = {i: data[starts[i]:ends[i]].tobytes().decode() for i in np.flatnonzero(runs == 0).tolist()}
        for i, piece in others.items():
            word = piece.rstrip(".,")
            runs[i] = 1 + (len(word) < len(piece)) if word.isalpha() else 0
        sizes, parts, single = np.zeros(len(starts), dtype=np.int64), [], np.flatnonzero(runs == 0).tolist()
        plain = np.flatnonzero(runs)
        text, places = _joined(data, starts[plain], ends[plain])
        cuts = places[::TOGETHER].tolist() + [len(text)]
        groups = [plain[i:i + TOGETHER] for i in range(0, len(plain), TOGETHER)]
        found = self._ids([text[a:b].tobytes().decode() for a, b in zip(cuts[:-1], cuts[1:], strict=True)])
        for group, ids in zip(groups, found, strict=True):
            last = np.flatnonzero(self.ends_run[ids]) + 1
            if len(last) == runs[group].sum():
                sizes[group] = np.diff(last[np.cumsum(runs[group]) - 1], prepend=0)
                parts.append((group, ids))
            else:
                single += group.tolist()
        found = self._ids([others.get(i) or data[starts[i]:ends[i]].tobytes().decode() for i in single])
        sizes[single] = [len(ids) for ids in found]
        parts.append((np.array(single, dtype=np.int64), np.concatenate([*found, np.zeros(0, "<u4")])))
        order, ids = (np.concatenate(x) for x in zip(*parts, strict=True))
        all_ids = np.zeros(len(ids), "<u4")
        all_ids[_spread((np.cumsum(sizes) - sizes)[order], sizes[order])] = ids
        return all_ids, sizes

    def encode(self, data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in order, and how many each piece has."""
        distinct, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.hashes) + len(distinct) > self.most:
            self._forget()
        new = np.ones(len(distinct), dtype=bool)
        if len(self.hashes):
            at = np.searchsorted(self.hashes, distinct)
            new = self.hashes[np.minimum(at, len(self.hashes) - 1)] != distinct
        if new.any():
            ids, sizes = self._tokenise(data, words.starts[first[new]], words.ends[first[new]])
            hashes = np.concatenate((self.hashes, distinct[new]))
            order = np.argsort(hashes, kind="stable")
            self.starts = np.concatenate((self.starts, len(self.ids) + np.cumsum(sizes) - sizes))[order]
            self.hashes, self.sizes, self.ids = hashes[order], np.concatenate((self.sizes, sizes))[order], np.concatenate((self.ids, ids))
        at = np.searchsorted(self.hashes, distinct)[which]
        return self.ids[_spread(self.starts[at], self.sizes[at])], self.sizes[at]


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of runs of these sizes, one run after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pieces as one text, a space after each, and where each begins in it."""
    sizes = ends - starts
    places = np.cumsum(sizes + 1) - sizes - 1
    text = np.full(int((sizes + 1).sum()), 32, dtype=np.uint8)
    text[_spread(places, sizes)] = data[_spread(starts, sizes)]
    return text, places


def _latin_runs(text: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Per piece of a joined text: 1 for Latin letters, 2 if stops or commas follow them, 0 for anything else."""
    if not len(places):
        return np.zeros(0, dtype=np.int64)
    accented = text == 0xC3  # begins the letters from U+00C0 to U+00FF; two of that range are signs
    letter = (text | 32 >= 97) & (text | 32 <= 122) | accented
    letter[1:] |= accented[:-1] & (text[1:] != 0x97) & (text[1:] != 0xB7)
    stop = (text == 46) | (text == 44)
    wrong = ~letter & ~stop & (text != 32)
    wrong[:-1] |= stop[:-1] & letter[1:]
    wrong[places] |= ~letter[places]
    runs = 1 + np.logical_or.reduceat(stop, places)
    return np.where(np.logical_or.reduceat(wrong, places), 0, runs)


_ENCODERS: dict[str, PieceEncoder] = {}


def _write_shards(batches: Iterator[pa.RecordBatch], path: str, end_id: int, shard_tokens: int,
                  schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    if path not in _ENCODERS:
        _ENCODERS[path] = PieceEncoder(path)  # kept for the worker's next tasks
    encoder = _ENCODERS[path]
    part, first, held, docs, lengths = 0, 0, [], [], []

    def shard() -> pa.RecordBatch:
        nonlocal first
        ids = np.concatenate(held)
        row = [[part], [first], [len(ids)], [docs.copy()], [lengths.copy()], [WaveletMatrix.build(ids).to_bytes()]]
        first += len(ids)
        for x in (held, docs, lengths):
            x.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(row, schema, strict=True)], schema=schema)

    size = 0
    for batch in batches:
        part = batch.column("part")[0].as_py() if len(batch) else part
        names = batch.column("doc_id").to_pylist()
        for row, to, data, words in word_chunks(batch.column("text"), SPACED):
            ids, sizes = encoder.encode(data, words)
            ends = np.concatenate(([0], np.cumsum(sizes)))[words.offsets]
            for doc, a, b in zip(names[row:to], ends[:-1], ends[1:], strict=True):
                held.append(np.append(ids[a:b], np.uint32(end_id)))
                docs.append(doc)
                lengths.append(len(held[-1]))
                size += lengths[-1]
                if size >= shard_tokens:
                    yield shard()
                    size = 0
    if docs:
        yield shard()


def write_token_shards(docs: DataFrame, tokenizer: str, end_id: int = 1, shard_tokens: int = 1 << 20) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) in ascending id order and write the shards; returns the written table.

    ``tokenizer`` is the path of a tokenizer file that every executor has.
    Each document ends with ``end_id``; a null or empty text is that id
    alone.  Rows without an id come first, rows of equal id in the order of
    a hash of their text.  A shard closes once it holds ``shard_tokens`` ids.
    """
    order = [F.col("doc_id").asc_nulls_first(), F.col("tie")]
    ranged = (docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie"))
              .repartitionByRange(*order).sortWithinPartitions(*order)
              .select("doc_id", "text", F.spark_partition_id().alias("part")))
    kind = pa.list_(pa.int64())
    schema = pa.schema([("part", pa.int32()), ("first", pa.int64()), ("n_tokens", pa.int64()),
                        ("doc_ids", kind), ("lengths", kind), ("ids", pa.binary())])
    shards = ranged.mapInArrow(
        partial(_write_shards, path=tokenizer, end_id=end_id, shard_tokens=shard_tokens, schema=schema),
        "part int, first long, n_tokens long, doc_ids array<long>, lengths array<long>, ids binary")
    return write_new_table(docs.sparkSession, shards, "token_shards")


def _read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            one = {name: batch.column(name)[row].as_py() for name in ("start", "doc_ids", "lengths", "ids")}
            ids = WaveletMatrix.from_bytes(one["ids"]).to_array().tobytes()
            ends = np.cumsum(one["lengths"])
            starts = ends - one["lengths"]
            yield pa.RecordBatch.from_arrays(
                [pa.array(one["doc_ids"], pa.int64()), pa.array(starts + one["start"]),
                 pa.array([ids[4 * a:4 * b] for a, b in zip(starts, ends, strict=True)], pa.binary())],
                names=["doc_id", "start", "ids"])


def read_token_shards(shards: DataFrame) -> DataFrame:
    """Unpack shards: per document its id, its first position in the corpus, and its ids as little-endian 32-bit."""
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return (shards.join(parts, "part")
            .select((F.col("before") + F.col("first")).alias("start"), "doc_ids", "lengths", "ids")
            .mapInArrow(_read_shards, "doc_id long, start long, ids binary"))


def token_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write ``docs`` as shards, read them back, and digest each document's ids."""
    return (read_token_shards(write_token_shards(docs, tokenizer))
            .select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                    F.crc32("ids").alias("ids_crc32")))


def word_tokenizer() -> str:
    """The lower-casing word tokenizer in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_archive(spark, base_dir: str) -> DataFrame:
    """Every document's place, length and checksum in the corpus's token shards."""
    return token_digests(spark.read.parquet(f"{base_dir}/documents.parquet"), word_tokenizer())
