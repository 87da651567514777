from collections import defaultdict

from paddock.llm import mixing


def shares(sizes, weights, total):
    """Hand out by weight; cut off what is over twice the size and hand it out again."""
    out, full = {}, set()
    while True:
        left = total - sum(out[s] for s in full)
        open_ = [s for s in sizes if s not in full]
        out |= {s: left * weights[s] / sum(weights[x] for x in open_) for s in open_}
        over = [s for s in open_ if out[s] > 2 * sizes[s] + 1e-6]
        if not over:
            return out
        out |= {s: 2.0 * sizes[s] for s in over}
        full |= set(over)


def test_targets_and_taken_words(documents):
    rows = [(i, "w " * (i % 37), f"s{i % 5}" if i % 11 else None) for i in range(400)]
    rows += [(1000 + i, "w " * 400, "Big") for i in range(40)] + [(2000, None, "none"), (3, "w w w", "s3"), (3, "w w w", "s3")]
    out = mixing.mix(documents(rows)).collect()
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for r in out:
        size[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
        assert r["taken"] <= 2 * r["size"]
        assert all(0 <= u["position"] < 1 for u in r["uses"])
        assert r["source_size"] is not None
    order = sorted((s for s in size if s is not None)) + [None]
    wanted = shares(dict(size), {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}, 1.5 * sum(size.values()))
    for s in order:
        assert abs(target[s] - wanted[s]) < 1e-3 and abs(taken[s] - wanted[s]) <= 0.5001, s
    assert len(out) == len(rows)


def test_positions_follow_the_schedule(documents):
    rows = [(i, "w " * 10, "a" if i % 2 else "b") for i in range(4000)]
    uses = mixing.training_order(documents(rows), schedules=((2.0, 0.0), (0.0, 2.0)), share=1.0).collect()
    positions = [r["position"] for r in uses]
    assert positions == sorted(positions)
    early = sum(r["taken"] for r in uses if r["source"] == "a" and r["position"] < 0.5)
    assert abs(early / 20_000 - 0.75) < 0.01  # the integral of 2 - 2t up to one half
    assert mixing.training_order(documents(rows).where("false")).count() == 0
