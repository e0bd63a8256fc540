"""Token files against the tokenizer run on one whole text after another."""

from __future__ import annotations

import glob
import os
import random
import zlib
from functools import lru_cache

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tablewright.llm import token_files
from tests.llm.conftest import prose

if not os.environ.get("TOKENIZER_DIR"):
    pytest.skip("TOKENIZER_DIR is not set", allow_module_level=True)


@lru_cache
def plain_tokenizer(path: str | None) -> Tokenizer:
    tokenizer = Tokenizer.from_str(token_files.read_tokenizer(path))
    tokenizer.encode_special_tokens = True
    return tokenizer


def plain_ids(text: str | None, path: str | None = None) -> list[int]:
    return plain_tokenizer(path).encode(text or "", add_special_tokens=False).ids + [0]


def odd_texts() -> list[str | None]:
    """Every mix of white space, marks and letters at the places where texts are cut."""
    rng = random.Random(8)
    signs = [" ", "  ", "\n", "\t", "\r\n", " ", " ", "　", "\u0085", "\u001c", "\u0001", "a", "Zoë", "it's", "漢字", "é", "—", "!", "12", "🙂", "а", "​", "<|endoftext|>"]
    return [None, "", " ", prose(1, 3_000), " " * 100_000 + "x", *["".join(rng.choices(signs, k=rng.randint(1, 30))) for _ in range(600)]]


def test_files_hold_the_ids_of_whole_texts_in_order(spark, tmp_path):
    texts = odd_texts()
    rows = [(i * 3 - 50, t) for i, t in enumerate(texts)]
    expected, start = [], 0
    for i, text in rows:
        ids = plain_ids(text)
        expected.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    random.Random(1).shuffle(rows)
    spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 as part", "2 as tokens").write.parquet(f"{tmp_path}/documents.parquet")
    found = token_files.document_token_files(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == expected


@pytest.mark.parametrize("encoding, expected", [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")])
def test_encodings_row_groups_and_selective_reads(spark, tmp_path, encoding, expected):
    docs = spark.createDataFrame([(i, prose(i % 50, 200)) for i in range(3_000)], "doc_id bigint, text string")
    path = f"{tmp_path}/tokens"
    token_files.write_tokens(docs, path, token_files.read_tokenizer(), encoding=encoding, files=2, row_group_bytes=200_000, page_rows=100)
    files = [pq.ParquetFile(f).metadata for f in sorted(glob.glob(f"{path}/*.parquet"))]
    assert len(files) == 2 and all(f.num_row_groups > 1 for f in files)
    columns = {files[0].row_group(0).column(i).path_in_schema: files[0].row_group(0).column(i) for i in range(5)}
    assert expected in columns["tokens.list.element"].encodings
    assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings
    assert all(c.has_column_index and c.has_offset_index for c in columns.values())
    read = token_files.read_tokens(spark, path)
    assert [r["doc_id"] for r in read.filter("doc_id between 700 and 702").select("doc_id", "tokens").collect()] == [700, 701, 702]
    plan = read.filter("doc_id < 5").select("n_tokens")._jdf.queryExecution().executedPlan().toString()
    assert "tokens:array" not in plan.replace("n_tokens", "") and "LessThan(doc_id,5)" in plan


def test_other_tokenizers_see_whole_texts(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rules = token_files.read_tokenizer(path)
    assert not token_files.splits_after_words(rules)
    texts = ["", "One  two\nthree", prose(3, 50)]
    token_files.write_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), f"{tmp_path}/t", rules)
    assert [list(r["tokens"]) for r in token_files.read_tokens(spark, f"{tmp_path}/t").orderBy("doc_id").collect()] == [plain_ids(t, path) for t in texts]


def test_odd_rows(spark, odd_documents, tmp_path):
    token_files.write_tokens(odd_documents, f"{tmp_path}/odd", token_files.read_tokenizer())
    rows = token_files.read_tokens(spark, f"{tmp_path}/odd").orderBy("start").collect()
    ids = [r["doc_id"] for r in rows]
    assert ids[0] is None and ids[1:] == sorted(ids[1:]) and len(ids) == odd_documents.count()
    assert [r["start"] for r in rows[1:]] == list(np.cumsum([r["n_tokens"] for r in rows])[:-1])
    token_files.write_tokens(odd_documents.limit(0), f"{tmp_path}/empty", token_files.read_tokenizer())
    assert token_files.read_tokens(spark, f"{tmp_path}/empty").count() == 0
