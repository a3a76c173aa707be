"""Byte-level BPE encoding and decoding of whole text columns.

Pre-tokenisation works on arrays.  Every code point is mapped to a class; the class acts as
a transition function on four scanner states, and the functions are composed by an
associative scan, which tells for each apostrophe whether it may open a contraction.
Piece boundaries then follow from neighbouring classes, without a regular expression.
Pieces go through a cache of merged pairs, so each distinct piece is merged about once
per worker.

The pieces are those of the pattern
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.

Null and empty texts give no tokens.  Repeated rows are encoded like any other row.
"""

from __future__ import annotations

import base64
import functools
import heapq
import os
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from larder.llm.arrays import batch, binary_parts, keyed_texts, slices

LETTER, NUMBER, OTHER, SPACE, BLANK, APOSTROPHE = range(6)
_WHITE = [*range(0x09, 0x0E), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# Scanner states: 0 a piece may start here, 1 after a blank that joins the next piece,
# 2 inside a run of symbols, 3 after an apostrophe that began a piece.
# A function on the states is one byte, two bits for the image of each state.
_FUNCTION = np.array([0b00000000, 0b00000000, 0b10101010, 0b00000000, 0b01010101, 0b10101011], np.uint8)
_CACHE_ENTRIES = 300_000


def _compose_table() -> np.ndarray:
    f, g = np.meshgrid(np.arange(256), np.arange(256), indexing="ij")
    out = np.zeros((256, 256), np.int64)
    for state in range(4):
        out |= ((g >> (2 * ((f >> (2 * state)) & 3))) & 3) << (2 * state)
    return out.astype(np.uint8).ravel()


@functools.cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    kinds = {"L": LETTER, "N": NUMBER}
    classes = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8,
                          0x110000)
    classes[_WHITE] = SPACE
    classes[0x20] = BLANK
    classes[0x27] = APOSTROPHE
    return classes, _compose_table()


def scan_states(functions: np.ndarray, compose: np.ndarray) -> np.ndarray:
    """Compose the transition functions up to each position by doubling.

    A position is done when its function no longer depends on the state before it; a
    run of symbols reaches that after two characters, so the scan ends early.
    """
    scanned, step = functions, 1
    while step < len(scanned):
        open_ = np.flatnonzero(scanned[step:] != (scanned[step:] & 3) * 0b01010101) + step
        if not len(open_):
            break
        # The right operand is the later function: first what came before, then this position.
        merged = compose[scanned[open_ - step].astype(np.int64) * 256 + scanned[open_]]
        scanned = scanned.copy()
        scanned[open_] = merged
        step *= 2
    return scanned & 3


def piece_starts(codes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Mask of the code points that begin a piece; ``text_starts`` are the first points of the texts."""
    classes, compose = _tables()
    n = len(codes)
    kind = classes[codes]
    functions = _FUNCTION[kind]
    functions[text_starts] = (functions[text_starts] & 3) * 0b01010101
    white = kind >= SPACE
    white &= kind != APOSTROPHE
    run = np.where(kind == APOSTROPHE, OTHER, np.where(white, SPACE, kind)).astype(np.uint8)
    first = np.zeros(n + 1, bool)
    first[text_starts] = True
    first[n] = True
    starts = first[:n].copy()
    starts[1:] |= (run[1:] != run[:-1]) & (kind[:-1] != BLANK)
    starts[1:] |= white[1:] & ~white[:-1]
    starts[:-1] |= white[:-1] & ~white[1:] & ~first[1:n]
    quotes = np.flatnonzero(kind == APOSTROPHE)
    if len(quotes):
        quotes = quotes[scan_states(functions, compose)[quotes] == 3]
        padded = np.concatenate([codes, np.zeros(3, codes.dtype)])
        ends = np.concatenate([first, np.ones(3, bool)])
        one = np.where(ends[quotes + 1], 0, padded[quotes + 1])
        two = np.where(ends[quotes + 1] | ends[quotes + 2], 0, padded[quotes + 2])
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = ((two == ord("e")) & ((one == ord("r")) | (one == ord("v")))) | ((one == ord("l")) & (two == ord("l")))
        starts[quotes[short | long] + 1] = False
        after = np.concatenate([quotes[short] + 2, quotes[long] + 3])
        starts[after[after < n]] = True
    return starts


def load_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes to rank from the lines ``<base64 token> <rank>`` of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) }


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Join neighbouring parts of a piece, lowest rank first and leftmost among equals."""
    n = len(piece)
    nxt, prev = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i:i + 2])) is not None]
    heapq.heapify(heap)
    alive = bytearray(b"\1" * n)
    while heap:
        _, i, end = heapq.heappop(heap)
        j = nxt[i] if alive[i] else n
        if j >= n or nxt[j] != end:
            continue
        alive[j] = 0
        nxt[i] = end
        if end < n:
            prev[end] = i
            if (r := ranks.get(piece[i:nxt[end]])) is not None:
                heapq.heappush(heap, (r, i, nxt[end]))
        if (p := prev[i]) >= 0 and (r := ranks.get(piece[p:end])) is not None:
            heapq.heappush(heap, (r, p, end))
    out, i = [], 0
    while i < n:
        out.append(piece[i:nxt[i]])
        i = nxt[i]
    return out


class PieceCache(dict):
    """Piece bytes to their ids as little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.packed = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}

    def __missing__(self, piece: bytes) -> bytes:
        ids = self.packed.get(piece)
        if ids is None:
            ids = b"".join([self.packed[part] for part in merge_pairs(piece, self.ranks)])
        if len(piece) <= 64:
            if len(self) >= _CACHE_ENTRIES:
                self.clear()
            self[piece] = ids
        return ids


@functools.lru_cache(maxsize=2)
def _cache(rank_file: bytes) -> PieceCache:
    return PieceCache(load_ranks(rank_file))


@functools.lru_cache(maxsize=2)
def _vocabulary(rank_file: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All token bytes in rank order, with each token's start and length."""
    ranks = load_ranks(rank_file)
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    lengths = np.array([len(t) for t in tokens], np.int64)
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(lengths) - lengths, lengths


def encode_texts(data: bytes, lengths: np.ndarray, cache: PieceCache) -> list[bytes]:
    """Ids (packed) of consecutive UTF-8 texts that lie in ``data``."""
    codes = np.frombuffer(data.decode("utf-8", "surrogatepass").encode("utf-32-le", "surrogatepass"), np.uint32)
    width = np.ones(len(codes), np.int64)
    for limit in (0x80, 0x800, 0x10000):
        width += codes >= limit
    at = np.cumsum(width) - width
    text_at = np.cumsum(lengths) - lengths
    full = lengths > 0
    cuts = at[piece_starts(codes, np.searchsorted(at, text_at[full]))]
    bounds = np.searchsorted(cuts, np.append(text_at, len(data))).tolist()
    cuts = [*cuts.tolist(), len(data)]
    ids = [cache[data[a:b]] for a, b in zip(cuts, cuts[1:], strict=False)]
    return [b"".join(ids[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]


def read_rank_file(folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> bytes:
    """The rank file's bytes; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode(df: DataFrame, rank_file: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``key``, ``ids`` and ``ends``.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers, ``ends`` the end
    of each token in the text's bytes, in the same form.  The vocabulary (about 1 MB) is
    the only thing sent to the workers.
    """
    shared = df.sparkSession.sparkContext.broadcast(rank_file)
    schema = pa.schema([("key", pa.int64()), ("ids", pa.binary()), ("ends", pa.binary())])

    def run(batches):
        cache, (_, _, sizes) = _cache(shared.value), _vocabulary(shared.value)
        for rows in batches:
            data, offsets = binary_parts(rows["text"])
            for a, b in slices(np.diff(offsets)):
                part = data[offsets[a]:offsets[b]].tobytes()
                ids = encode_texts(part, np.diff(offsets[a:b + 1]), cache)
                ends = [np.cumsum(sizes[np.frombuffer(x, "<u4")]).astype("<u4").tobytes() for x in ids]
                yield batch(schema, rows["key"][a:b], ids, ends)

    return keyed_texts(df, key, text).selectExpr("cast(key as long) key", "text") \
        .mapInArrow(run, "key long, ids binary, ends binary").withColumnRenamed("key", key)


def decode(df: DataFrame, rank_file: bytes, key: str = "doc_id") -> DataFrame:
    """Adds ``decoded``, the bytes that the ids stand for; keeps ``key`` and ``ids``."""
    shared = df.sparkSession.sparkContext.broadcast(rank_file)
    schema = pa.schema([("key", pa.int64()), ("ids", pa.binary()), ("decoded", pa.binary())])

    def text_of(ids: bytes, ends: bytes) -> bytes:
        flat, starts, sizes = _vocabulary(shared.value)
        out = []
        tokens, ends = np.frombuffer(ids, "<u4"), np.frombuffer(ends, "<u4").astype(np.int64)
        for a in range(0, len(tokens), 1 << 18):
            part, size = tokens[a:a + (1 << 18)], sizes[tokens[a:a + (1 << 18)]]
            begin = int(ends[a] - size[0])
            source = np.repeat(starts[part] - (ends[a:a + (1 << 18)] - size - begin), size)
            source += np.arange(len(source))
            out.append(flat[source].tobytes())
        return b"".join(out)

    def run(batches):
        for rows in batches:
            for i in range(0, len(rows), 512):
                part = rows.slice(i, 512)
                yield batch(schema, part["key"], part["ids"],
                            [text_of(a, b) for a, b in zip(part["ids"].to_pylist(), part["ends"].to_pylist(),
                                                           strict=True)])

    return df.selectExpr(f"`{key}` key", "ids", "ends").mapInArrow(run, "key long, ids binary, decoded binary") \
        .withColumnRenamed("key", key)
