"""Test token counting, encoding and decoding against the SentencePiece library."""

import itertools
import math
import random
import struct

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from holdshort.cluster import create_local_df
from holdshort.llm import pieces
from holdshort.llm.piece_codec import Decoder, Encoder, decode_tokens, encode_texts
from holdshort.llm.pieces import Vocabulary
from holdshort.llm.token_counts import TokenCounter, with_token_counts
from tests.helpers import assert_rows, get_data_dir
from tests.llm.helpers import make_documents, get_physical_plan, make_random_text

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  a  b\n\n c\t",
    " " * 70,
    "=" * 300,
    "</s><s><0x41>",
    "\0é😀𒀀𒀀",
    "a);\r\n",
]


class Tokenizer:
    def __init__(self, model_path=None):
        vocabulary = Vocabulary.load(model_path)
        self.pieces = list(vocabulary.pieces)
        self.library = sentencepiece.SentencePieceProcessor(
            model_proto=vocabulary.serialized
        )
        self.encode = Encoder(vocabulary)
        self.count = TokenCounter(vocabulary)
        self.decode = Decoder(vocabulary)

    def assert_agrees(self, texts):
        expected = self.library.encode(texts)
        ids = self.encode(pa.array(texts))
        assert ids.to_pylist() == expected
        assert self.count(pa.array(texts)).to_pylist() == list(map(len, expected))
        assert self.decode(ids).to_pylist() == [
            self.library.decode(row) for row in expected
        ]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer()


def serialize_pieces(entries):
    """Serialize (text, score, type) pieces to protobuf (1 normal, 2 unknown, 4 user-defined)."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    return b"".join(
        encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for text, score, piece_type in entries
    )


def make_unigram_model(scores):
    return serialize_pieces(
        [("<unk>", 0, 2), *((text, score, 1) for text, score in scores.items())]
    )


def test_user_defined_symbols_are_matched_first_and_not_split(tmp_path):
    symbols = ["<sep>", "<sep>x", "<se", "p><", "tionq", "▁the▁end"]
    extended_model = Vocabulary.load().serialized + serialize_pieces(
        (text, 0, 4) for text in symbols
    )
    (tmp_path / "symbols.model").write_bytes(extended_model)
    parts = [*symbols, "<s", "ep>", "na", "tion", "q", "x", " ", " the", " end"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 6))) for _ in range(3000)]
    Tokenizer(str(tmp_path / "symbols.model")).assert_agrees(texts)


def test_bpe_model_on_concatenated_pieces(tokenizer):
    rng = random.Random(0)
    concatenated = ["".join(rng.choices(tokenizer.pieces, k=6)) for _ in range(3000)]
    tokenizer.assert_agrees([*EDGE_CASE_TEXTS, *tokenizer.pieces, *concatenated])


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text() | st.text("aelnst -=.\n▁", max_size=40), min_size=1, max_size=5)
)
def test_bpe_model_on_arbitrary_text(tokenizer, texts):
    tokenizer.assert_agrees(texts)


def test_unigram_model_with_ties_and_unknown_characters(tmp_path):
    scores = {
        "▁": -1,
        "a": -1,
        "b": -1,
        "aa": -2,
        "ab": -2,
        "ba": -1.5,
        "▁a": -2,
        "bab": -2.5,
    }
    (tmp_path / "ties.model").write_bytes(
        make_unigram_model({**scores, "ax": -20, "xb": -3})
    )
    texts = [
        "".join(text) for n in range(7) for text in itertools.product("abx ", repeat=n)
    ]
    Tokenizer(str(tmp_path / "ties.model")).assert_agrees(texts)


def test_near_ties_follow_cumulative_score_rounding_in_long_texts(tmp_path):
    rng = random.Random(0)
    ngrams = [
        "".join(text) for n in (1, 2, 3) for text in itertools.product("abc", repeat=n)
    ]
    scores = {
        text: rng.choice([0, 2e-3, 1]) * rng.random() - 3.1 * len(text)
        for text in ngrams
    }
    (tmp_path / "close.model").write_bytes(make_unigram_model({"▁": -2.1, **scores}))
    texts = [
        "".join(rng.choices("aabbcc x", k=n)) for n in [*[30] * 500, 3000, 120_000]
    ]
    Tokenizer(str(tmp_path / "close.model")).assert_agrees(texts)


def test_unigram_model_prefers_user_defined_symbols(tmp_path):
    symbols = serialize_pieces(
        (text, 0, 4) for text in ["ab", "bab", "abaé", "▁bb", "x"]
    )
    scores = {"▁": -0.1, "a": -0.05, "b": -0.2, "é": -0.1, "ba": -0.01, "xx": -0.01}
    (tmp_path / "symbols.model").write_bytes(make_unigram_model(scores) + symbols)
    texts = ["".join(text) for text in itertools.product("abxé ", repeat=6)]
    Tokenizer(str(tmp_path / "symbols.model")).assert_agrees(texts)


def test_full_size_unigram_model_on_every_document(tokenizer, tmp_path):
    # The scores are synthetic: they follow Zipf's law over the BPE model's pieces.
    ranked = enumerate(sorted(tokenizer.pieces, key=len), start=10)
    scores = {
        text.replace(" ", "▁"): -round(math.log(10 * rank), 1) for rank, text in ranked
    }
    (tmp_path / "zipf.model").write_bytes(make_unigram_model(scores))
    texts = pq.read_table(f"{get_data_dir('sf0.01')}/documents.parquet")[
        "text"
    ].drop_null()
    Tokenizer(str(tmp_path / "zipf.model")).assert_agrees(texts.to_pylist())


def test_word_cache_eviction_does_not_change_results(tokenizer, monkeypatch):
    monkeypatch.setattr(pieces, "_REMEMBERED_WORDS", 40)
    for seed in range(4):
        tokenizer.assert_agrees([make_random_text(seed, 300)])


def test_handles_edge_cases_and_column_collisions(spark, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "twice",
        "twice",
        "a▁b",
        make_random_text(0, 400_000),
        "ab" * 50_000,
    ]
    docs = make_documents(spark, texts).withColumns(
        {"n_tokens": F.lit("old"), "ids": F.lit(7)}
    )
    ids = tokenizer.library.encode([text or "" for text in texts])

    counted = with_token_counts(docs).drop("text")
    assert_rows(counted, [(i, len(row), 7) for i, row in enumerate(ids)])
    encoded = encode_texts(docs).drop("text")
    assert get_physical_plan(encoded).count(
        "EvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(encoded)
    assert_rows(
        decode_tokens(encoded),
        [
            (i, len(row), 7, row, text != "a▁b", (text or "").replace("▁", " "))
            for i, (row, text) in enumerate(zip(ids, texts))
        ],
    )
    assert with_token_counts(decode_tokens(encode_texts(docs.limit(0)))).collect() == []


def test_decodes_edge_case_token_ids(spark, tokenizer):
    a_id, byte_id = tokenizer.library.piece_to_id(["▁a", "<0xFF>"])
    expected = [
        (None, ""),
        ([], ""),
        ([1, a_id, 2], "a"),
        ([a_id, None, -5, 10**6], "a" + " ⁇ " * 3),
    ]
    expected.append(([byte_id], "\N{REPLACEMENT CHARACTER}"))
    assert_rows(
        decode_tokens(create_local_df(spark, expected, "token_ids array<int>")),
        expected,
    )
