"""Test encoding and decoding against sentencepiece, and against naive BPE on synthetic vocabularies."""

import gc
import os
import weakref
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from emberlake.llm import pieces, recipe
from emberlake.llm.piece_model import Kind, PieceModel
from tests.building import collect_as_map, records, table
from tests.llm.texts import make_conflicting_columns, documents, prose

HYPOTHESIS_SETTINGS = settings(
    max_examples=500, deadline=None, database=None, derandomize=True
)
EDGE_CASE_TEXTS = [
    "",
    " ",
    "\n",
    "▁a▁",
    "<s></s><unk><0x41>",
    "a\0b\r\n",
    "🔥𠜎 ᚠ",
    " " * 77 + "x" + " " * 19,
    "-" * 333,
]


@pytest.fixture(scope="module")
def model_file() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], recipe.TOKENIZER_FILE).read_bytes()


@pytest.fixture(scope="module")
def library(model_file) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model_file)


@pytest.fixture(scope="module")
def model(model_file) -> PieceModel:
    return PieceModel.parse(model_file)


def test_encoder_matches_sentencepiece_on_arbitrary_text(model, library):
    encoder = pieces.Encoder(model, add_start=True)

    @HYPOTHESIS_SETTINGS
    @given(
        st.text()
        | st.text(" ▁aeilnst.=\r\n")
        | st.lists(st.integers(0, 31_999)).map(library.decode)
    )
    def assert_same_ids(text):
        assert encoder(text.encode()).tolist() == library.encode(
            text, add_bos=True, add_eos=True
        )

    assert_same_ids()


def test_encoder_matches_sentencepiece_on_all_pieces_and_repeated_spaces(
    model, library, monkeypatch
):
    monkeypatch.setattr(pieces, "MEMO_SIZE", 50_000)
    monkeypatch.setattr(pieces, "MEMO_PAIRS", 20_000)
    encoder = pieces.Encoder(model, add_end=False)
    texts = [
        *model.pieces,
        *(
            f"a{' ' * num_spaces}{word}"
            for num_spaces in range(70)
            for word in ("", "the", "🔥")
        ),
    ]
    assert [encoder(text.encode()).tolist() for text in texts] == library.encode(texts)


def test_encoder_is_garbage_collected_after_use(model):
    encoder = pieces.Encoder(model)
    encoder(b"some words")
    encoder_ref = weakref.ref(encoder)
    del encoder
    gc.collect()
    assert encoder_ref() is None


def test_decoder_matches_sentencepiece_on_arbitrary_ids(model, library):
    decoder = pieces.Decoder(model)

    @HYPOTHESIS_SETTINGS
    @given(
        st.lists(
            st.integers(0, 31_999)
            | st.integers(0, 270)
            | st.sampled_from([1, 2, 229, 153, 132, 28_705])
        )
    )
    def assert_same_text(ids):
        assert decoder(np.array(ids, int)) == library.decode(ids)

    assert_same_text()


@HYPOTHESIS_SETTINGS
@given(
    st.dictionaries(st.text("ab", min_size=2, max_size=5), st.integers(-4, 0)),
    st.text("ab", max_size=30),
)
def test_encoder_matches_naive_bpe_with_ties_and_unreachable_pieces(scores, text):
    tokens = list(text)
    while merges := [
        (-scores[a + b], pos)
        for pos, (a, b) in enumerate(zip(tokens, tokens[1:]))
        if a + b in scores
    ]:
        _, pos = min(merges)
        tokens[pos : pos + 2] = [tokens[pos] + tokens[pos + 1]]
    vocabulary = {"a": 0, "b": 0, **scores}
    model = PieceModel(
        list(vocabulary),
        list(vocabulary.values()),
        [Kind.NORMAL] * len(vocabulary),
        dummy_prefix=False,
    )
    assert [
        model.pieces[token_id]
        for token_id in pieces.Encoder(model, add_end=False)(text.encode())
    ] == tokens


def test_round_trip_matches_sentencepiece_on_edge_case_rows(spark, model, library):
    texts = [None, *EDGE_CASE_TEXTS, prose(1, 100_000), "ab" * 50_000]
    docs = documents(
        spark,
        [*enumerate(texts), *[(None, "twice")] * 2],
        **make_conflicting_columns("ids", "decoded"),
    )
    actual = records(pieces.decode(pieces.encode(docs, model), model))
    assert len(actual) == len(texts) + 2
    for row in actual:
        assert row["ids"] == library.encode(row["text"] or "", add_eos=True)
        assert (row["decoded"], row["a.b"]) == (library.decode(row["ids"]), "extra")


def test_decodes_null_and_out_of_range_ids(spark, model):
    id_lists = [None, [], [None, 264], [-1, 264, 10**6]]
    df = table(spark, {"n": "int", "ids": "array<int>"}, enumerate(id_lists, start=1))
    assert collect_as_map(pieces.decode(df, model), "n", "decoded") == {
        1: "",
        2: "",
        3: "a",
        4: " ⁇  a ⁇ ",
    }


def test_empty_input_returns_no_rows(spark, model):
    assert records(pieces.encode_and_decode(documents(spark, []), model)) == []


def test_rejects_unsupported_model_type(model_file):
    # The appended trainer spec overrides the original and sets the model type to unigram.
    with pytest.raises(ValueError, match="not of the merge type"):
        PieceModel.parse(model_file + b"\x12\x02\x18\x01")
