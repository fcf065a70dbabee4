import numpy as np

from rill.llm import toxicity


def weight(text):
    machine = toxicity.ToxicityGrammar({}, ()).automaton()
    return np.expm1(toxicity.features(text, machine)[0])


def test_clauses_scale_the_weight():
    plain = weight("what an idiot")
    assert weight("you are an idiot") > plain > weight("this is not idiot talk") > 0
    assert weight("she said, what an idiot") == plain  # the report ends with its clause
    assert weight("a claim he said about that idiot") < weight("a claim he about that idiot")
    assert weight("idiotic") == weight("a nice day") == weight("") == 0


def test_learned_words_find_held_out_texts(spark, make_docs):
    rng = np.random.default_rng(8)
    words = [f"{a}{b}" for a in ("lor", "mip", "tes", "van") for b in ("am", "est", "ido", "urn")]
    rows, labels = [], []
    for i in range(600):
        own, toxic = list(rng.choice(words, 40)), int(i % 4 == 0)
        own[7] = "grobbelix" if toxic else own[7]  # an insult that no list holds
        rows.append((i, " ".join(own), "xx", "a"))
        labels.append((i, toxic))
    docs, table = make_docs(rows), spark.createDataFrame([*labels, (5000, None)], "doc_id bigint, toxic int")
    grammar = toxicity.learn(docs, table.filter("doc_id < 400"))
    found = {r["doc_id"]: r["score"] >= 0.7 for r in toxicity.score_texts(docs, grammar).collect()}
    assert all(found[i] == bool(toxic) for i, toxic in labels[400:])


def test_odd_rows(spark, odd_docs):
    grammar = toxicity.learn(odd_docs, spark.createDataFrame([(1, None)], "doc_id bigint, toxic int"))
    assert all(0 <= r["score"] < 0.7 for r in toxicity.score_texts(odd_docs, grammar).collect())
    assert toxicity.score_texts(odd_docs.limit(0), grammar).count() == 0
