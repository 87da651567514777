import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from paddock.llm import alignment
from paddock.llm.perfect_hash import PerfectHash


@pytest.fixture(scope="module")
def files():
    read = lambda name: open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb").read()
    return read("byte_bpe_50k.json"), read("piece_bpe_32k.model")


def test_perfect_hash_numbers_all_keys_once():
    keys = np.random.default_rng(1).choice(1 << 40, 50_000, replace=False)
    hashed = PerfectHash(keys)
    assert sorted(hashed.places(keys)) == list(range(len(keys)))
    assert hashed.places(np.arange(100)).max() < len(keys)
    assert PerfectHash(keys[:0]).places(keys[:3]).tolist() == [-1] * 3


def plain(texts, files):
    """Groups and links of each text by comparing every pair of tokens' bytes."""
    a_model = Tokenizer.from_str(files[0].decode())
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_proto=files[1])
    letters = {c: b for b, c in zip([*range(33, 127), *range(161, 173), *range(174, 256)], map(chr, [*range(33, 127), *range(161, 173), *range(174, 256)]))}
    letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in letters.values())}
    out = []
    for text in texts:
        a = a_model.encode(" " + (text or ""), add_special_tokens=False).ids
        b = b_model.encode(text or "")
        a_bytes = [bytes(letters[c] for c in a_model.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if len(p) == 6 and p.startswith("<0x") else p.replace("▁", " ").encode()
                   for p in map(b_model.id_to_piece, b)]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            out.append(([], [], [], ""))
            continue
        spans = lambda tokens: [(sum(map(len, tokens[:i])), sum(map(len, tokens[:i + 1]))) for i in range(len(tokens))]
        a_at, b_at = spans(a_bytes), spans(b_bytes)
        links = [(x, y) for x, (s, e) in zip(a, a_at) for y, (t, f) in zip(b, b_at) if s < f and t < e]
        groups, low = [], 0
        for end in sorted({e for _, e in a_at} & {e for _, e in b_at}):
            inside = lambda ids, at: ",".join(str(i) for i, (s, e) in zip(ids, at) if low <= s and e <= end)
            groups.append(f"{inside(a, a_at)}|{inside(b, b_at)}")
            low = end
        out.append((a, b, links, ";".join(groups)))
    return out


@pytest.mark.parametrize("most_pairs", [alignment.PAIRS, 300])
def test_equals_comparison_of_all_tokens(documents, files, monkeypatch, most_pairs):
    monkeypatch.setattr(alignment, "GROUP_TOKENS", 50)
    texts = ["The cat sat.", "the Cat  sat on the mat", "naïve café, 日本語 🙂", "tab\tand\nline", "", None, " ", "<|endoftext|> <s>",
             "a▁b", "nul\x00", "The cat sat.", "1234567 89", "x" * 300, "\U0010ffff", "thethethe onthe"]
    rows = [(i, t, "s") for i, t in enumerate(texts)] + [(0, "The cat", "s"), (None, "sat on", "s")]
    wanted = plain([t for _, t, _ in rows], files)
    count = Counter(pair for _, _, links, _ in wanted for pair in set(links))
    best = {}
    for (a, _), n in count.items():
        best[a] = max(best.get(a, 0), n)
    lines = [(str(i), len(a), len(b), groups.count("|"), len(links), sum(count[p] == best[p[0]] for p in links), sum(count[p] for p in links),
              hashlib.sha256(groups.encode()).hexdigest() if a else "") for (i, _, _), (a, b, links, groups) in zip(rows, wanted)]
    out = alignment.digest(alignment.align(documents(rows), *files, most_pairs=most_pairs)).collect()
    assert sorted((str(r[0]), *r[1:]) for r in out) == sorted(lines)


def test_empty_table(documents, files):
    assert alignment.align(documents({}), *files).count() == 0
