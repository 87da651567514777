"""Byte-level BPE: texts to token ids and back, the same ids as the public libraries give.

A text is first cut into pieces (words with the space before them, numbers,
signs, white space), and byte pairs are merged within each piece. The cuts are
found for many texts at once and without a regular expression: every character
becomes a symbol by its class and its next neighbours, every symbol is a
function on the few states of a small automaton, and composing functions is
associative. So a scan composes them in parallel lanes and gives the state
before every character. Each distinct piece is merged once and then looked up.

Odd input: a null text is an empty one and has no tokens; rows that repeat an
id are encoded each. Strings that name special tokens are plain text.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.words import chunks

LETTER, NUMBER, OTHER, SHORT, LONG, PREFIX, ALONE, WHITE, END = range(9)
#: States after a character. In FREE the next character always begins a piece;
#: LAST and TWO wait for one and two more letters of a suffix such as 's or 'll.
FREE, IN_WORD, IN_NUMBER, IN_OTHER, PREFIXED, IN_WHITE, LAST, TWO = range(8)
#: Letters that form a piece of their own with the apostrophe before them.
SUFFIXES = ("s", "t", "re", "ve", "m", "ll", "d")
#: Characters that one lane of the scan reads; pieces that the cache holds.
LANE, CACHED = 512, 150_000
#: Text bytes cut at once; bound the memory of a task.
CHUNK = 1 << 18
_CODEPOINTS = 0x110000


def _next_state(state: int, symbol: int) -> int:
    if symbol == LETTER:
        return {TWO: LAST, LAST: FREE}.get(state, IN_WORD)
    if symbol in (SHORT, LONG):
        # an apostrophe that belongs to a run of signs begins no suffix
        return IN_OTHER if state in (IN_OTHER, PREFIXED) else (LAST if symbol == SHORT else TWO)
    return {NUMBER: IN_NUMBER, OTHER: IN_OTHER, PREFIX: PREFIXED, WHITE: IN_WHITE}.get(symbol, FREE)


def _begins(state: int, symbol: int) -> bool:
    """Whether a character begins a piece, given the state before it."""
    if symbol == LETTER:
        return state not in (IN_WORD, PREFIXED, LAST, TWO)
    if symbol in (OTHER, SHORT, LONG):
        return state not in (IN_OTHER, PREFIXED)
    return {NUMBER: state not in (IN_NUMBER, PREFIXED), WHITE: state != IN_WHITE}.get(symbol, True)


@cache
def _functions() -> tuple[np.ndarray, np.ndarray]:
    """All compositions of the symbols' functions: their table of products, and their values.

    The first nine functions are those of the symbols themselves.
    """
    known = [tuple(_next_state(s, symbol) for s in range(8)) for symbol in range(9)]
    values = list(known)  # two symbols may have equal functions; both keep their place
    place = {f: i for i, f in reversed(list(enumerate(known)))}
    for first in values:
        for second in known:
            both = tuple(second[s] for s in first)
            if both not in place:
                place[both] = len(values)
                values.append(both)
    product = np.array([[place[tuple(g[s] for s in f)] for g in values] for f in values], np.uint8)
    return product, np.array(values, np.uint8)


def compose_prefixes(functions: np.ndarray) -> np.ndarray:
    """The composition of all functions up to and including each place."""
    product, _ = _functions()
    if len(functions) <= LANE:
        out = functions.copy()
        for i in range(1, len(out)):
            out[i] = product[out[i - 1], out[i]]
        return out
    lanes = -(-len(functions) // LANE)
    grid = np.full(lanes * LANE, END, np.uint8)
    grid[:len(functions)] = functions
    grid = np.ascontiguousarray(grid.reshape(lanes, LANE).T)
    for step in range(1, LANE):
        grid[step] = product[grid[step - 1], grid[step]]
    before = compose_prefixes(grid[-1])[:-1]
    grid[:, 1:] = product[before[None, :], grid[:, 1:]]
    return grid.T.ravel()[:len(functions)]


@cache
def _classes() -> np.ndarray:
    """LETTER, NUMBER, WHITE or OTHER of every code point, by the tables of the tokenizer library.

    Unicode versions differ in their letters, so Python's own tables would not do.
    """
    import tiktoken
    out = np.full(_CODEPOINTS + 1, OTHER, np.uint8)
    out[-1] = END
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (WHITE, r"\s")):
        single = tiktoken.Encoding("bytes", pat_str=pattern, special_tokens={},
                                   mergeable_ranks={bytes([b]): b for b in range(256)})
        for low in range(0, _CODEPOINTS, 4096):
            if not 0xD800 <= low < 0xE000:  # surrogates are no characters
                some = "".join(map(chr, range(low, low + 4096)))
                found = bytes(single.encode_ordinary(some)).decode().encode("utf-32-le")
                out[np.frombuffer(found, np.uint32)] = kind
    return out


def _symbols(code: np.ndarray) -> np.ndarray:
    """The symbol of each character; texts in ``code`` are each followed by an end mark."""
    kind = _classes()[code]
    after = np.append(kind[1:], END)
    # the last white space before a word belongs to it if it is a plain space
    closing = (kind == WHITE) & (after != WHITE) & (after != END)
    out = np.where(closing, np.where(code == ord(" "), PREFIX, ALONE), kind).astype(np.uint8)
    quotes = np.flatnonzero(code == ord("'"))
    padded = np.append(code, [_CODEPOINTS] * 2)
    for suffix in SUFFIXES:
        fits = quotes
        for i, letter in enumerate(suffix, 1):
            fits = fits[padded[fits + i] == ord(letter)]
        out[fits] = SHORT if len(suffix) == 1 else LONG
    return out


def pieces(texts: list[str]) -> tuple[list[str], np.ndarray]:
    """All pieces of the texts in order, and how many each text has."""
    size = np.fromiter(map(len, texts), np.int64, len(texts))
    whole, ends = "".join(texts), np.cumsum(size)
    code = np.insert(np.frombuffer(whole.encode("utf-32-le"), np.uint32), ends, _CODEPOINTS)
    symbols = _symbols(code)
    _, values = _functions()
    state = np.empty(len(code), np.uint8)
    state[:1] = FREE
    state[1:] = values[compose_prefixes(symbols)[:-1], FREE]
    begins = np.array([[_begins(s, y) for y in range(9)] for s in range(8)])[state, symbols]
    begins[symbols == END] = False
    start = np.flatnonzero(begins)
    row = np.searchsorted(ends + np.arange(len(texts)), start, "right")
    cuts = [*(start - row).tolist(), len(whole)]  # without the end marks before them
    return [whole[a:b] for a, b in zip(cuts, cuts[1:])], np.bincount(row, minlength=len(texts))


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes and ids of a rank file's content."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


class PairMerger(dict):
    """The ids of each piece, as bytes; merged when first asked for."""

    def __init__(self, ranks: dict[bytes, int]):
        import tiktoken
        super().__init__()
        self.merge = tiktoken.Encoding("pieces", pat_str=r"[\s\S]+", mergeable_ranks=ranks,
                                       special_tokens={}).encode_ordinary

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHED:
            self.clear()
        ids = np.array(self.merge(piece), "<u4").tobytes()
        if len(piece) <= 64:
            self[piece] = ids
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        cut, counts = pieces(texts)
        merged, ends = list(map(self.__getitem__, cut)), np.cumsum(counts).tolist()
        return [b"".join(merged[a:b]) for a, b in zip([0, *ends], ends)]


class TokenBytes:
    """The bytes of every token id, for decoding many ids at once."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, i in ranks.items():
            tokens[i] = token
        self.size = np.array([len(t) for t in tokens], np.int64)
        self.start = np.cumsum(self.size) - self.size
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> bytes:
        """The text's bytes, each token laid down where ``ends`` says that it ends."""
        size = self.size[ids]
        total = int(ends[-1]) if len(ends) else 0
        return self.data[np.repeat(self.start[ids] - (ends - size), size) + np.arange(total)].tobytes()


def _encode(batches: Iterator[pa.RecordBatch], lines: bytes) -> Iterator[pa.RecordBatch]:
    ranks = read_ranks(lines)
    merger, size = PairMerger(ranks), TokenBytes(ranks).size
    for batch in batches:
        for part in chunks(batch, most=CHUNK):
            ids = merger.encode([text or "" for text in part.column("text").to_pylist()])
            ends = [np.cumsum(size[np.frombuffer(i, "<u4")]).astype("<u4").tobytes() for i in ids]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary()), pa.array(ends, pa.binary())],
                                             ["doc_id", "ids", "ends"])


def _decode(batches: Iterator[pa.RecordBatch], lines: bytes) -> Iterator[pa.RecordBatch]:
    tokens = TokenBytes(read_ranks(lines))
    for batch in batches:
        read = lambda column, i: np.frombuffer(batch.column(column)[i].as_buffer(), "<u4").astype(np.int64)
        whole = [tokens.decode(read("ids", i), read("ends", i)) for i in range(batch.num_rows)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"), pa.array(whole, pa.binary())],
                                         ["doc_id", "ids", "decoded"])


def encode(documents: DataFrame, ranks: bytes) -> DataFrame:
    """doc_id, ``ids`` and ``ends`` of every document's tokens.

    ``ranks`` is the content of a rank file. ``ids`` and ``ends`` are packed as
    little-endian unsigned 32-bit integers, so numpy reads them without a copy;
    ``ends`` holds the byte of the UTF-8 text at which each token ends.
    """
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
        .mapInArrow(partial(_encode, lines=ranks), "doc_id long, ids binary, ends binary")


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """doc_id, ids and the ``decoded`` bytes of every encoded text."""
    return encoded.select("doc_id", "ids", "ends") \
        .mapInArrow(partial(_decode, lines=ranks), "doc_id long, ids binary, decoded binary")


def digest(decoded: DataFrame) -> DataFrame:
    """One comparable row per document."""
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
