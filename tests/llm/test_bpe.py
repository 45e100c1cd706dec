import base64
import os
import random
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from postloom.llm.bpe import SPLIT_PATTERN, Tokenizer, decode_tokens, encode_texts
from postloom.llm.queries import VOCABULARY_FILE, tokenize_with_digests
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def rank_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE


@pytest.fixture(scope="module")
def tokenizer(rank_file) -> Tokenizer:
    return Tokenizer.from_file(rank_file)


@pytest.fixture(scope="module")
def expected_ids(rank_file):
    lines = map(bytes.split, rank_file.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return reference.encode_ordinary


def encode(tokenizer: Tokenizer, *texts: str) -> list[list[int]]:
    return tokenizer.encode(pa.array(texts, pa.binary())).to_pylist()


@settings(deadline=None, max_examples=40)
@given(
    st.lists(
        st.text(st.sampled_from("aaeinst  \n\t\x1c\x85'1.é漢😀"), max_size=200),
        max_size=9,
    )
)
def test_token_ids_match_tiktoken(tokenizer, expected_ids, texts):
    assert encode(tokenizer, *texts) == [expected_ids(text) for text in texts]


def test_encode_decode_round_trip(spark, tokenizer, expected_ids):
    rng = random.Random(1)
    long_word = "".join(rng.choices("abcde", k=20_000))
    texts = [
        *EDGE_CASE_TEXTS,
        "one",
        "<|endoftext|> it's",
        generate_prose(rng, 100_000),
        long_word,
        " " * 3001,
    ]
    rows = [(doc_id, text, "old") for doc_id, text in enumerate(texts)]
    docs_df = make_df(spark, rows, "id int, text string, token_ids string")
    for row in (
        decode_tokens(encode_texts(docs_df, tokenizer), tokenizer).toArrow().to_pylist()
    ):
        assert row["token_ids"] == expected_ids(texts[row["id"]] or "")
        assert row["decoded"].decode() == (row["text"] or "")
    assert collect_sorted_rows(encode_texts(docs_df.filter("id < 0"), tokenizer)) == []


def test_digests_are_computed_in_single_python_udf_pass(spark, expected_ids):
    def compute_expected(text: str) -> tuple:
        ids = expected_ids(text)
        packed = b"".join(token.to_bytes(4, "little") for token in ids)
        return (
            len(ids),
            sha256(packed).hexdigest(),
            sha256(text.encode()).hexdigest(),
            ids,
        )

    result_df = tokenize_with_digests(
        make_df(spark, enumerate(EDGE_CASE_TEXTS), "doc_id long, text string")
    )
    assert (
        result_df._jdf.queryExecution().executedPlan().toString().count("EvalPython")
        == 1
    )
    assert collect_sorted_rows(result_df) == [
        (n, *compute_expected(text or "")) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]


def test_rank_ties_merge_leftmost_pair_in_small_and_large_batches():
    tokenizer = Tokenizer.from_ranks(BYTE_VOCAB | {b"aa": 256})
    assert encode(tokenizer, "aaa") == [[256, 97]]
    suffixes = "bcdefghijklmnopqrstuvwxyz"
    assert encode(tokenizer, *(f"aaa{c}" for c in suffixes)) == [
        [256, 97, ord(c)] for c in suffixes
    ]


def test_piece_in_vocabulary_skips_merges():
    assert encode(Tokenizer.from_ranks(BYTE_VOCAB | {b"abc": 300}), "abc", "abcd") == [
        [300],
        [*b"abcd"],
    ]


@pytest.mark.parametrize("unknown", [-1, 256, 301, None])
def test_decode_rejects_unknown_token_ids(unknown):
    with pytest.raises(ValueError, match="not in the vocabulary"):
        Tokenizer.from_ranks(BYTE_VOCAB | {b"abc": 300}).decode(
            pa.array([[97, unknown]])
        )


def test_vocabulary_requires_all_byte_tokens():
    with pytest.raises(ValueError, match="256 bytes"):
        Tokenizer.from_ranks({b"a": 0})
