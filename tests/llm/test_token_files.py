"""Files of token ids: exact round trips. All texts are made up."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clicklens.llm.token_files import TokenFile, TokenFileWriter, read_token_files, write_token_files
from clicklens.llm.tokens import WordTokenizer, read_definition

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 31, 32])
def test_any_stretch_reads_back(tmp_path, bits):
    rng = np.random.default_rng(bits)
    ids = rng.integers(0, 1 << bits, 1000, dtype=np.uint64).astype(np.uint32)
    writer = TokenFileWriter(pa.OSFile(str(tmp_path / "x"), "wb"), bits, block=64)
    for part in np.split(ids, [0, 3, 3, 400, 999]):
        writer.add(part)
    writer.close()
    file = TokenFile(pa.OSFile(str(tmp_path / "x")))
    assert file.starts[-1] == -(-1000 * bits // 8)
    for a, n in [(0, 1000), (0, 0), (63, 2), (64, 64), (999, 1), (130, 700)]:
        assert (file.read(a, n) == ids[a:a + n]).all()


def test_documents_come_back_in_order(spark, tmp_path):
    from tokenizers import Tokenizer
    encoder = Tokenizer.from_file(TOKENIZER)
    texts = [None, "", " \n", "Don't stop <|endoftext|>here, café 中文 1234 !!", "ab " * 70_000, "one two"]
    rows = [(i, t) for i, t in enumerate(texts)][::-1] + [(5, "one two"), (5, "other"), (None, "no key")]
    frame = (spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
             .select("*", *(F.lit("clash").alias(c) for c in ("key", "row", "n", "file", "first", "start"))))
    index = write_token_files(frame, TOKENIZER, str(tmp_path / "out"), end_id=1)
    got = sorted(read_token_files(index, str(tmp_path / "out")).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in got] == [None, 0, 1, 2, 3, 4, 5, 5, 5]
    place, wanted = 0, sorted((i is not None, i or 0, t or "") for i, t in rows)
    found = []
    for row in got:
        ids = np.frombuffer(row["ids"], "<u4")
        assert row["start"] == place and row["n_tokens"] == len(ids) and ids[-1] == 1
        place += len(ids)
        found.append((row["doc_id"] is not None, row["doc_id"] or 0, ids[:-1].tolist()))
    assert sorted(found) == sorted((a, b, encoder.encode(t, add_special_tokens=False).ids) for a, b, t in wanted)
    few = read_token_files(index.where("doc_id IN (0, 4)"), str(tmp_path / "out")).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in few} == {r["doc_id"]: r["n_tokens"] for r in got if r["doc_id"] in (0, 4)}


def test_no_documents(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    index = write_token_files(empty, TOKENIZER, str(tmp_path / "out"), end_id=1)
    assert read_token_files(index, str(tmp_path / "out")).isEmpty()


def test_words_with_like_hashes_are_told_apart():
    memory = WordTokenizer(read_definition(TOKENIZER))
    hashes = np.array([5, 6, 7, 1 << 63, (1 << 63) + 1, (1 << 64) - 1], np.uint64)
    assert memory._find(hashes)[1].tolist() == [0, 1, 2, 3, 4, 5]
    memory._learn(hashes[[0, 2, 3]], ["one", "two", "three"])
    place, new = memory._find(hashes)
    assert place[[0, 2, 3]].tolist() == [0, 1, 2] and new.tolist() == [1, 4, 5]
