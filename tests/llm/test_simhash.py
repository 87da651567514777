import xxhash

from paddock.llm import simhash
from paddock.llm.components import connected_components


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_force(prints, bits=3):
    """Smallest reachable id, by comparing all pairs again and again."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if group[a] < group[b] and (prints[a] ^ prints[b]).bit_count() <= bits:
                    group[b], changed = group[a], True
    return group


def test_equals_brute_force(documents, corpus):
    prints = {i: plain_fingerprint(t) for i, t in corpus.items()}
    groups = brute_force(prints)
    rows = simhash.digest(simhash.near_duplicates(documents(corpus))).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in rows} == \
        {i: (f"{prints[i]:016x}", groups[i]) for i in corpus}


def test_links_of_every_distance(spark):
    """Values at 1 to 5 bits from a centre, in either half and across, chained and apart."""
    prints = [0, 0b111, 0b111 << 32, 0b11 | 1 << 40, 1 << 50 | 0b11 << 60, 0xFFFF, 0xFFFF << 48 | 0xFF, 0xF0F0F0, 0xF0F0F0 ^ 0b11111]
    for bits in (1, 2, 3, 4):
        signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
        rows = simhash.near_groups(spark.createDataFrame(signed, "fingerprint long"), bits).collect()
        found = {r["fingerprint"] % (1 << 64): r["group"] for r in rows}
        wanted = brute_force(dict(enumerate(prints)), bits)
        for i, a in enumerate(prints):
            for j, b in enumerate(prints[:i]):
                assert (wanted[i] == wanted[j]) == (found.get(a, i + 0.5) == found.get(b, j + 0.5)), (bits, i, j)


def test_one_document_of_each_group_stays(documents, corpus):
    table = documents(corpus)
    kept = simhash.keep_one_per_group(table)
    groups = brute_force({i: plain_fingerprint(t) for i, t in corpus.items()})
    assert kept.columns == table.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(groups.values()))


def test_rows_with_repeated_and_null_ids(documents):
    """Copies go and unique texts stay, whatever ids they share."""
    text = {c: " ".join(f"{c}{i}" for i in range(30)) for c in "abcdefg"}
    rows = [(1, text["a"]), (2, text["a"]), (2, text["b"]), (3, text["c"]), (3, text["c"]), (None, text["d"]), (None, text["d"]),
            (None, text["e"]), (None, text["a"]), (4, text["f"]), (4, text["g"])]
    kept = simhash.keep_one_per_group(documents([(i, t, "s") for i, t in rows])).collect()
    assert sorted((r["text"], r["doc_id"]) for r in kept) == [
        (text["a"], 1), (text["b"], 2), (text["c"], 3), (text["d"], None), (text["e"], None), (text["f"], 4), (text["g"], 4)]
    assert simhash.keep_one_per_group(documents({})).count() == 0


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 160)] + [(7, 7), (300, 200), (None, 5)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    roots = {r["node"]: r["root"] for r in rows}
    assert roots == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 160)} | {200: 200, 300: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
