from collections import Counter

from scorekit.llm.samples import LabelledSample
from tests.llm.corpora import make_corpus


def test_long_texts_do_not_displace_short_texts_from_sample(spark):
    texts = [f"{i:010}" * (1 if i < 100 else 800) for i in range(140)]
    docs = make_corpus(spark, texts, lang=["aa", "bb"] * 50 + ["cc"] * 40)
    sample = LabelledSample.draw(docs, "lang", max_rows=1000, max_bytes=10_000, seed=0)
    assert Counter(sample.labels) == {"aa": 50, "bb": 50, "cc": 1}
