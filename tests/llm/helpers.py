"""Documents made up for the tests, with odd rows among them."""

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"

LONG = " ".join(f"word{i % 977} and{i % 31}" for i in range(40_000))
ODD_TEXTS = [None, "", " \n\t", "one", "Two words", "a b c d e f g", "a b c d e f g", LONG, "<|endoftext|>", "é漢😀 'll"]


def documents(spark, texts=ODD_TEXTS, sources=("s1", None, "s2")):
    rows = [(i, t, "en", sources[i % len(sources)], len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)
