"""Byte-level BPE encoding and decoding, run as DuckDB queries inside Spark tasks.

Each task splits its texts into pieces, and a recursive query merges the pieces it has not met
before.  In every round the token positions of all unfinished pieces become rows that are joined with
the table of token pairs, and pairs of lowest rank become one token, until no pair is left.  Decoding
joins token ids with the vocabulary and concatenates the bytes by position.

The table of pairs covers every way to cut a token into two other tokens, so a pair merges exactly when
its joined bytes are a token, as in the tiktoken library.

Merging only the leftmost pair of lowest rank would take a round for each merge, too many for words of
thousands of letters.  Two rules bring the rounds down to a handful for pieces of any length:

- Between two tokens that no token of the vocabulary can ever span, a piece is cut in two, and each
  part merges its own leftmost pair of lowest rank.
- A pair merges at once, whatever its rank, if every token that could take away one of its halves has
  a higher rank.  In a row of overlapping pairs of one rank, as in "aaaa", every second pair merges.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ticketlake.llm.workers import release_memory

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: The same pattern for ASCII texts, which the standard library matches faster.
ASCII_SPLIT = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"
)

#: Bytes of the pieces, and tokens, that one DuckDB query takes; they bound its memory.  A longer piece is
#: taken alone: one of a million bytes needs 2 to 3 seconds and 300 MB.
BYTES_PER_QUERY = 100_000
TOKENS_PER_QUERY = 100_000
#: Texts that are split, encoded or decoded together.
TEXTS_PER_STEP = 500
#: Encoded pieces that a Python worker remembers before it starts anew; each takes up to 1 kB.
REMEMBERED_PIECES = 120_000

#: Stands for the rank of a pair that is no token.
NO_RANK = 2**31 - 1

MERGE_PIECES = f"""
WITH RECURSIVE state(part, pos, id, done) AS (
    SELECT part, pos, id, false FROM tokens
    UNION ALL
    (WITH neighbours AS (
        SELECT part, pos, id, if(lead(part) OVER by_pos = part, lead(id) OVER by_pos, NULL) AS next
        FROM state WHERE NOT done WINDOW by_pos AS (ORDER BY pos)
    ), ranked AS (  -- each token with the pair that it begins
        SELECT part, pos, id, coalesce(merged, {NO_RANK}) AS merged, coalesce(by_left, {NO_RANK}) AS by_left,
               coalesce(by_right, {NO_RANK}) AS by_right, l IS NULL AS ends_part
        FROM neighbours LEFT JOIN pairs ON l = id AND r = next
    ), compared AS (
        SELECT *, row_number() OVER by_pos AS spot, lag(ends_part, 1, true) OVER by_pos AS starts_part,
               lag(by_left, 1, {NO_RANK}) OVER by_pos AS left_rival,
               lead(by_right, 1, {NO_RANK}) OVER by_pos AS right_rival
        FROM ranked WINDOW by_pos AS (ORDER BY pos)
    ), lowest AS (
        SELECT part, min(merged::BIGINT << 32 | pos) & 4294967295 AS pos FROM ranked WHERE merged < {NO_RANK} GROUP BY part
    ), unrivalled AS (  -- overlapping ones follow each other and have the same rank
        SELECT pos, merged < left_rival AS free, spot - row_number() OVER (ORDER BY pos) AS chain
        FROM compared WHERE merged < {NO_RANK} AND merged <= left_rival AND merged <= right_rival
    ), linked AS (
        SELECT pos, first_value(free) OVER in_chain AS free, row_number() OVER in_chain AS link
        FROM unrivalled WINDOW in_chain AS (PARTITION BY chain ORDER BY pos)
    ), chosen AS (
        SELECT pos FROM linked WHERE free AND link % 2 = 1 UNION SELECT pos FROM lowest
    ), placed AS (
        SELECT part, c.pos, if(chosen.pos IS NULL, id, merged) AS id, lag(chosen.pos) OVER by_pos IS NOT NULL AS absorbed,
               max(if(starts_part, c.pos, 0)) OVER by_pos AS new_part
        FROM compared c LEFT JOIN chosen ON chosen.pos = c.pos WINDOW by_pos AS (ORDER BY c.pos)
    )
    SELECT new_part, pos, id, part NOT IN (SELECT part FROM lowest) FROM placed WHERE NOT absorbed)
)
SELECT pos, id FROM state WHERE done ORDER BY pos
"""

DECODE = """
SELECT text, string_agg(letters, '' ORDER BY pos) AS letters FROM tokens JOIN vocabulary USING (id) GROUP BY text
"""


def load_ranks(spark: SparkSession, path: str) -> Broadcast:
    """The rank file at `path` (base64 token and rank on each line), sent to every executor.

    Its size is fixed by the vocabulary, about 1 MB for 50,000 tokens."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def neighbour_ranks(ranks: dict[bytes, int]) -> dict[str, pa.Array]:
    """Every two tokens l and r that can be neighbours inside a longer token, or form one, with

    - merged: the rank of l and r joined,
    - by_left: the lowest rank of a token that takes r away from its right neighbour, by joining it with
      a token that ends with l,
    - by_right: the lowest rank of a token that joins l with a token that begins with r;

    each is NO_RANK if there is none."""
    found: dict[int, int] = {}
    columns = [array("i") for _ in range(5)]
    lefts, rights, merged, by_left, by_right = columns
    for token, rank in ranks.items():
        for cut in range(1, len(token)):
            if token[:cut] not in ranks or token[cut:] not in ranks:
                continue
            ends = [k for k in range(cut) if token[k:cut] in ranks]
            begins = [k for k in range(len(token), cut, -1) if token[cut:k] in ranks]
            for start in ends:
                for end in begins:
                    left, right = ranks[token[start:cut]], ranks[token[cut:end]]
                    row = found.setdefault(left << 32 | right, len(lefts))
                    if row == len(lefts):
                        for column, value in zip(columns, (left, right, NO_RANK, NO_RANK, NO_RANK)):
                            column.append(value)
                    if end == len(token):
                        by_left[row] = min(by_left[row], rank)
                    if start == 0:
                        by_right[row] = min(by_right[row], rank)
                        if end == len(token):
                            merged[row] = rank
    names = ("l", "r", "merged", "by_left", "by_right")
    return {name: pa.array(memoryview(column), pa.int32()) for name, column in zip(names, columns)}


def parse_ranks(rank_file: bytes) -> dict[bytes, int]:
    return {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines())}


@lru_cache(maxsize=1)
def packed_neighbours(rank_file: bytes) -> bytes:
    """`neighbour_ranks` of a rank file in Arrow's stream format, about 6 MB for 50,000 tokens."""
    table, sink = pa.table(neighbour_ranks(parse_ranks(rank_file))), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def share_neighbours(ranks: Broadcast) -> Broadcast:
    """The table of token pairs, made once and not by every Python worker, which would take seconds and memory."""
    return SparkSession.active().sparkContext.broadcast(packed_neighbours(ranks.value))


class Codec:
    """Encodes and decodes in one Python worker, with the vocabulary in a DuckDB database in memory.

    The database is open only while there is work: its allocator keeps the memory of finished queries."""

    def __init__(self, rank_file: bytes, neighbours: bytes | None = None):
        import numpy as np
        import regex

        self.ranks = parse_ranks(rank_file)
        self.split = regex.compile(SPLIT_PATTERN)
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], dtype="int32")
        self.packed: dict[str, bytes] = {}
        # Byte b is kept as the character 256 + b, so any bytes make a valid string.
        letters = ["".join(chr(256 + b) for b in t) for t in self.ranks]
        self.tables = {
            "pairs": pa.ipc.open_stream(neighbours or packed_neighbours(rank_file)).read_all(),
            "vocabulary": pa.table({"id": pa.array(self.ranks.values(), pa.int32()), "letters": pa.array(letters)}),
        }
        self.db = None

    def _open(self) -> None:
        import duckdb

        if self.db is None:
            self.db = duckdb.connect(config={"threads": 1, "memory_limit": "2GB", "temp_directory": ""})
            for name, table in self.tables.items():
                self.db.register("given", table)
                self.db.execute(f"CREATE TABLE {name} AS FROM given")
                self.db.unregister("given")

    def rest(self) -> None:
        """Forget the encoded pieces and close the database until the next text comes."""
        self.packed.clear()
        if self.db is not None:
            self.db.close()
            self.db = None

    def _merge(self, pieces: list[str]) -> None:
        import numpy as np

        self._open()
        raw = [p.encode() for p in pieces]
        starts = np.cumsum([0, *map(len, raw)], dtype="int32")
        self.db.register("tokens", pa.table({
            "part": np.repeat(starts[:-1], np.diff(starts)), "pos": np.arange(starts[-1], dtype="int32"),
            "id": self.bytes[np.frombuffer(b"".join(raw), dtype="uint8")],
        }))
        merged = self.db.sql(MERGE_PIECES).fetchnumpy()
        self.db.unregister("tokens")
        values, ends = merged["id"].astype("<u4").tobytes(), (np.searchsorted(merged["pos"], starts) * 4).tolist()
        for piece, start, end in zip(pieces, ends, ends[1:]):
            self.packed[piece] = values[start:end]

    def _learn(self, pieces: set[str]) -> None:
        """Make `packed` hold the ids of every piece in `pieces`."""
        if len(self.packed) > REMEMBERED_PIECES:
            self.packed.clear()
        unknown, size = [], 0
        for piece in pieces - self.packed.keys():
            raw = piece.encode()
            if raw in self.ranks:
                self.packed[piece] = self.ranks[raw].to_bytes(4, "little")
                continue
            if unknown and size + len(raw) > BYTES_PER_QUERY:
                self._merge(unknown)
                unknown, size = [], 0
            unknown.append(piece)
            size += len(raw)
        if unknown:
            self._merge(unknown)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        split = [(ASCII_SPLIT if t.isascii() else self.split).findall(t) if t else [] for t in texts]
        self._learn(set().union(*split))
        return [b"".join(map(self.packed.__getitem__, pieces)) for pieces in split]

    def decode(self, packed: list[bytes | None]) -> list[bytes]:
        import numpy as np

        self._open()
        text = np.repeat(np.arange(len(packed), dtype="int32"), [len(p or b"") // 4 for p in packed])
        ids = np.frombuffer(b"".join(p or b"" for p in packed), dtype="<u4").astype("int32")
        parts: list[list[bytes]] = [[] for _ in packed]
        for n in range(0, len(ids), TOKENS_PER_QUERY):
            some = slice(n, n + TOKENS_PER_QUERY)
            self.db.register("tokens", pa.table({
                "text": text[some], "pos": np.arange(len(ids[some]), dtype="int32"), "id": ids[some],
            }))
            for t, letters in self.db.sql(DECODE).fetchall():
                parts[t].append(letters.encode("utf-16-le")[::2])
            self.db.unregister("tokens")
        return [b"".join(p) for p in parts]


def _steps(batches: Iterator[pa.Array]) -> Iterator[list]:
    """The values of `batches` in short lists; results of a whole batch would fill the worker's memory.

    At the end, the worker gives back what its codec can build anew, as its next task may be of another kind."""
    for batch in batches:
        for k in range(0, len(batch), TEXTS_PER_STEP):
            yield batch[k:k + TEXTS_PER_STEP].to_pylist()
            release_memory()
    for codec in _codecs.values():
        codec.rest()
    release_memory()


_codecs: dict[int, Codec] = {}


def _codec(ranks: Broadcast, neighbours: Broadcast) -> Codec:
    """The worker's codec for `ranks`, kept while Spark reuses the worker."""
    key = hash(ranks.value)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = Codec(ranks.value, neighbours.value)
    return _codecs[key]


def encode(text: Column, ranks: Broadcast) -> Column:
    """The token ids of a text as little-endian unsigned 32-bit integers, in one binary value.

    Special tokens are never produced.  Null and empty texts give an empty value."""
    neighbours = share_neighbours(ranks)

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _steps(batches):
            yield pa.array(_codec(ranks, neighbours).encode(texts), pa.binary())

    return F.arrow_udf(encode_batches, "binary")(text)


def decode(ids: Column, ranks: Broadcast) -> Column:
    """The bytes that packed token ids stand for.  Null and empty values give no bytes, and ids
    that the vocabulary lacks add none."""
    neighbours = share_neighbours(ranks)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for packed in _steps(batches):
            yield pa.array(_codec(ranks, neighbours).decode(packed), pa.binary())

    return F.arrow_udf(decode_batches, "binary")(ids)


def round_trip(text: Column, ranks: Broadcast) -> Column:
    """`encode` and `decode` in one pass, as struct<ids binary, decoded binary>.

    One Python worker does both, with one vocabulary in its memory."""
    neighbours = share_neighbours(ranks)

    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _steps(batches):
            ids = _codec(ranks, neighbours).encode(texts)
            both = pa.array(ids, pa.binary()), pa.array(_codec(ranks, neighbours).decode(ids), pa.binary())
            yield pa.StructArray.from_arrays(both, ["ids", "decoded"])

    return F.arrow_udf(code, "ids binary, decoded binary")(text)
