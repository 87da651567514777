import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from paddock.llm import byte_bpe
from paddock.llm.token_counts import PATTERN


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        return lines.read()


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=byte_bpe.read_ranks(ranks), special_tokens={})


def odd_texts():
    """Made-up texts of characters that the cuts depend on, in random order."""
    rng = random.Random(1)
    parts = ["'", "''", "s", "t", "re", "ve", "ll", "d", "m", "S", "ſ", " ", "  ", "\n", "\t ", "\xa0", " ", "\x1c", "é",
             "ǅ", "数", "٣", "²", "½", "_", "-", "🙂", "́", "\x00", "12", "a", "<|endoftext|>", "\U0010ffff", "͸"]
    return ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(4000)]


def test_same_ids_as_the_library(ranks, library):
    texts = ["", " ", "'", "it's", "don't 'tis we'll", " 's", "a  b", "end  ", *odd_texts(), "x" * 20_000, "ab " * 5000, "'s" * 3000]
    found = byte_bpe.PairMerger(byte_bpe.read_ranks(ranks)).encode(texts)
    for text, ids in zip(texts, found, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text), text[:80]


def test_scan_equals_one_step_after_another():
    _, values = byte_bpe._functions()
    symbols = np.random.default_rng(2).integers(0, 9, 3 * byte_bpe.LANE ** 2 // 2 + 7).astype(np.uint8)
    found = values[byte_bpe.compose_prefixes(symbols), byte_bpe.FREE]
    state = byte_bpe.FREE
    for symbol, after in zip(symbols.tolist(), found.tolist(), strict=True):
        state = byte_bpe._next_state(state, symbol)
        assert state == after


def test_documents_come_back_whole(spark, documents, corpus, ranks, library):
    rows = [(i, t, "s") for i, t in corpus.items()] + [(7, "it's", "s"), (None, "no id", "s")]
    out = byte_bpe.digest(byte_bpe.decode(byte_bpe.encode(documents(rows), ranks), ranks)).collect()
    sha = lambda data: hashlib.sha256(data).hexdigest()
    wanted = []
    for i, text, _ in rows:
        ids = library.encode_ordinary(text or "")
        wanted.append((str(i), len(ids), sha(np.array(ids, "<u4").tobytes()), sha((text or "").encode())))
    assert sorted((str(r["doc_id"]), *r[1:]) for r in out) == sorted(wanted)
    assert byte_bpe.decode(byte_bpe.encode(documents({}), ranks), ranks).count() == 0


def test_ends_lie_in_the_text(documents, ranks):
    row = byte_bpe.encode(documents({1: "naïve café"}), ranks).first()
    ends = np.frombuffer(bytes(row["ends"]), "<u4")
    assert (np.diff(ends) > 0).all() and ends[-1] == len("naïve café".encode())
