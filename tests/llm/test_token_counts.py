from rill.llm.bpe import codec
from rill.llm.corpus import tokenizer_file
from rill.llm.token_counts import apply_batch, totals

PATH = tokenizer_file("byte_bpe_50k.tiktoken")


def test_totals_follow_inserts_revisions_deletes_and_repeats(spark, tmp_path):
    def changes(*rows):
        return spark.createDataFrame(rows, "sign int, source string, lang string, text string, tokens string")

    rollup = str(tmp_path / "totals")
    first = changes((1, "a", "en", "one two", ""), (1, "a", "en", "gone", ""), (1, None, None, None, ""), (1, "b", "de", "x", ""))
    assert apply_batch(rollup, "1", first, PATH, "v1") and not apply_batch(rollup, "1", first, PATH, "v1")
    apply_batch(rollup, "2", changes((-1, "a", "en", "one two", ""), (1, "a", "en", "one two three", ""),
                                     (-1, "a", "en", "gone", ""), (-1, "b", "de", "x", "")), PATH, "v1")
    apply_batch(rollup, "3", changes((1, "a", "en", "again", "")).limit(0), PATH, "v1")
    assert {tuple(r) for r in totals(spark, rollup).collect()} == {
        ("a", "en", "v1", 1, len(codec(PATH).encode("one two three"))), (None, None, "v1", 1, 0)}
