"""Token alignment against a plain version that encodes every text by itself."""

import os

import plain
from beatwise.llm import alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
#: Made-up texts: repeated words, characters spread over tokens, control strings and text that one side can't give back.
TEXTS = [
    "the cat and the dog", "the cat and the dog", "The  cat\tand\n the dog ", None, "", " ", "  ", "a", " été é́a  b ", "你好 𐍈𐍈 x",
    "<|endoftext|> <s>a</s>", "x▁y z", "fi ﬁ 1,234.5", "\x00\r\n", "nbsp and　wide blanks", "word " * 5000, "ab" * 4000,
]


def test_alignment_equals_a_plain_version(spark):
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(TEXTS)], "doc_id long, text string, Groups string").repartition(3)
    found = sorted(alignment.align(docs, *FILES).collect(), key=lambda r: r.doc_id)
    one = alignment.Aligner(*FILES)
    expected = plain.alignment(TEXTS, one.a, one.b, one.bytes_a, one.bytes_b)
    assert [tuple(r)[1:] for r in found] == expected
    assert found[3].groups == "" and found[11].n_a == 0


def test_an_empty_table_gives_no_rows(spark):
    assert alignment.align(spark.createDataFrame([], "doc_id long, text string"), *FILES).count() == 0


def test_a_worker_starts_afresh_when_it_remembers_too_much(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(alignment, "MOST_REMEMBERED", 3)
    one, texts = alignment.Aligner(*FILES), pa.array(["one two three four five", None, "six"])
    first, second = one.align(texts), one.align(texts)
    assert first[1] == second[1] and (first[0] == second[0]).all()
