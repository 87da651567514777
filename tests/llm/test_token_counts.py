import os

from tokenizers import Tokenizer

from paddock.llm.token_counts import TokenRollup, count_tokens, net_change

SCHEMA = "doc_id long, source string, lang string, version string, tokens long"


def test_signed_batches_count_once(spark, tmp_path):
    counts = lambda *rows: spark.createDataFrame([(i, s, None, "v1", n) for i, s, n in rows], SCHEMA)
    rollup = TokenRollup(spark, str(tmp_path / "totals"))
    assert rollup.totals().count() == 0
    assert rollup.apply("one", net_change(counts((1, "a", 5), (2, "a", 7), (3, None, 0), (4, "b", 9))))
    revise_and_delete = net_change(counts((2, "a", 8)), counts((2, "a", 7), (4, "b", 9)))
    assert rollup.apply("two", revise_and_delete)
    assert not rollup.apply("two", revise_and_delete)
    assert rollup.apply("empty", net_change(counts()))
    # an attempt that stopped before its commit leaves changes that no commit names
    revise_and_delete.selectExpr("*", "'three' AS batch", "'lost' AS attempt").write.mode("append").parquet(rollup.changes)
    totals = {(r["source"], r["lang"]): (r["documents"], r["tokens"]) for r in rollup.totals().collect()}
    assert totals == {("a", None): (2, 13), (None, None): (1, 0)}


def test_counts_equal_those_of_another_library(documents):
    folder = os.environ["TOKENIZER_DIR"]
    texts = {1: "It's a test, isn't it?  Yes", 2: None, 3: "", 4: "naïve 日本語 🙂\n\n", 5: "long " * 30_000}
    other = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rows = count_tokens(documents(texts), os.path.join(folder, "byte_bpe_50k.tiktoken"), "v1").collect()
    assert {r["doc_id"]: r["tokens"] for r in rows} == {i: len(other.encode(t or "").ids) for i, t in texts.items()}
    assert {r["version"] for r in rows} == {"v1"}
