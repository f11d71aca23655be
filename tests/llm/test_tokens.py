"""Tests for SentencePiece encoding and cached token counts, using the tokenizer libraries as the reference."""

import pickle

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from signalbox.llm import pieces, queries
from signalbox.llm.token_counts import CountCache, TokenCounter, count_tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, make_df
from tests.support import to_sorted_tuples

PIECE_FILE = queries.tokenizer_path(queries.PIECE_MODEL)
BYTE_LEVEL_FILE = queries.tokenizer_path(queries.COUNTING_TOKENIZER)
FRAGMENTS = [
    *"aabst  \n\t'.,1é東▁😀   \x85",
    "the",
    "ing",
    "'ll",
    "<|endoftext|>",
    "    ",
    "==",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=30).map(
        "".join
    ),
    min_size=1,
)


@pytest.fixture(scope="module")
def library() -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=PIECE_FILE)


@pytest.fixture(scope="module")
def model() -> pieces.PieceModel:
    return pieces.PieceModel(PIECE_FILE)


@pytest.fixture(scope="module")
def byte_level() -> tuple[TokenCounter, tokenizers.Tokenizer]:
    return TokenCounter(BYTE_LEVEL_FILE), tokenizers.Tokenizer.from_file(
        BYTE_LEVEL_FILE
    )


def test_document_token_ids_match_sentencepiece_and_round_trip(
    spark, corpus_folder, documents, library
):
    encoded = collect_by_id(queries.piece_round_trip(spark, corpus_folder))
    for document in documents:
        row = encoded[document["doc_id"]]
        assert row["token_ids"] == library.encode(document["text"] or "")
        assert row["round_trip"] and row["n_tokens"] == len(row["token_ids"])


@settings(deadline=None, max_examples=300)
@given(TEXTS_STRATEGY)
def test_encode_and_decode_match_sentencepiece(model, library, texts):
    ids = model.encode(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert model.decode(ids).to_pylist() == [
        library.decode(token_ids) for token_ids in ids.to_pylist()
    ]


def test_segments_each_word_once_across_batches(library, monkeypatch):
    model = pieces.PieceModel(PIECE_FILE)
    segmented_words = []
    original_encode = model._encode_sorted
    monkeypatch.setattr(
        model,
        "_encode_sorted",
        lambda words: segmented_words.extend(words) or original_encode(words),
    )
    for texts in (
        ["slow trains wait"],
        ["fast trains pass", "", "fast trains pass"],
        ["slow trains pass"],
    ):
        assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)
    assert sorted(segmented_words) == [" fast", " pass", " slow", " trains", " wait"]


def test_model_is_cached_per_worker(model):
    serialized = pickle.dumps(pieces.PieceModel(PIECE_FILE))
    assert pieces._get_cached_model(
        pickle.loads(serialized)
    ) is pieces._get_cached_model(pickle.loads(serialized))
    assert pieces._get_cached_model(model) is model


def test_word_cache_eviction_preserves_token_ids(library, monkeypatch):
    monkeypatch.setattr(pieces, "_REMEMBERED_WORD_BYTES", 60)
    model = pieces.PieceModel(PIECE_FILE)
    for text in [
        "slow trains wait at red signals",
        "ab" * 100,
        "fast trains pass green signals",
    ] * 2:
        assert model.encode(pa.array([text])).to_pylist() == [library.encode(text)]
        assert model._recent.nbytes <= 64


@pytest.mark.parametrize("setting", ["add_dummy_prefix", "remove_extra_whitespaces"])
def test_encoding_matches_sentencepiece_with_toggled_normalizer_setting(
    tmp_path, setting
):
    with open(PIECE_FILE, "rb") as file:
        model_proto = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    setattr(
        model_proto.normalizer_spec,
        setting,
        not getattr(model_proto.normalizer_spec, setting),
    )
    path = tmp_path / "other.model"
    path.write_bytes(model_proto.SerializeToString())
    texts = ["", " ", "  slow   trains ", "a▁b\x00c\n"]
    expected = sentencepiece.SentencePieceProcessor(model_file=str(path)).encode(texts)
    assert pieces.PieceModel(str(path)).encode(pa.array(texts)).to_pylist() == expected


def test_unigram_model_finds_optimal_segmentation(documents, tmp_path):
    """Reuse the vocabulary as a unigram model whose piece probabilities decrease with rank."""
    with open(PIECE_FILE, "rb") as file:
        model_proto = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    model_proto.trainer_spec.model_type = model_proto.trainer_spec.UNIGRAM
    for rank, piece in enumerate(model_proto.pieces):
        piece.score = -4 - rank / 4096
    path = tmp_path / "unigram.model"
    path.write_bytes(model_proto.SerializeToString())
    unigram = sentencepiece.SentencePieceProcessor(model_file=str(path))
    texts = [row["text"][:300] for row in documents[:200]] + [
        text for text in EDGE_CASE_TEXTS if text and len(text) < 300
    ]
    for text, ids in zip(
        texts, pieces.PieceModel(str(path)).encode(pa.array(texts)).to_pylist()
    ):
        assert unigram.decode(ids) == text
        assert sum(map(unigram.get_score, ids)) == pytest.approx(
            sum(map(unigram.get_score, unigram.encode(text)))
        )


def test_decode_handles_null_special_and_invalid_ids(spark, model, library):
    word_ids = library.encode("word")
    model.encode(pa.array(["a model that was used here can still be sent to tasks"]))
    id_arrays = [
        None,
        [],
        [1, *word_ids, 2],
        [0],
        [None],
        [10**6],
        [library.piece_to_id("<0xFF>")],
        word_ids,
        word_ids,
    ]
    tokens_df = spark.createDataFrame(
        list(enumerate(id_arrays)), "n long, token_ids array<int>"
    ).withColumn("text", F.lit(1))
    texts = [
        text
        for _, text in to_sorted_tuples(
            pieces.decode(tokens_df, model).select("n", "text")
        )
    ]
    assert texts == ["", "", "word", *[library.decode([0])] * 3, "�", "word", "word"]


def test_document_token_counts_match_reference_tokenizer(
    spark, corpus_folder, documents, byte_level
):
    texts = [row["text"] or "" for row in documents]
    counts = map(len, byte_level[1].encode_batch(texts, add_special_tokens=False))
    expected = [
        (row["doc_id"], len(text.encode()), n, n > 1024)
        for row, text, n in zip(documents, texts, counts)
    ]
    assert to_sorted_tuples(
        queries.document_tokens(spark, corpus_folder)
    ) == to_sorted_tuples(expected)


@settings(deadline=None, max_examples=500)
@given(TEXTS_STRATEGY)
def test_per_word_counting_matches_full_text_counts(byte_level, texts):
    counter, tokenizer = byte_level
    expected = [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]
    assert counter.count(pa.array(texts)).to_pylist() == expected


def test_counts_full_text_when_tokenizer_adds_and_drops_tokens():
    path = queries.tokenizer_path("word_bpe_49k.json")
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    expected = map(
        len,
        tokenizers.Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        ),
    )
    assert TokenCounter(path).count(pa.array(texts)).to_pylist() == list(expected)


def test_count_cache_deduplicates_misses_and_isolates_tokenizer_versions(
    spark, tmp_path, byte_level, library
):
    def collect_counts(rows: list[tuple], counter: TokenCounter) -> list[tuple]:
        documents_df = make_df(spark, "documents", rows).withColumns(
            {name: F.lit(1) for name in ("digest", "n_tokens")}
        )
        return to_sorted_tuples(
            count_tokens(documents_df, counter, str(tmp_path)).drop("n_bytes")
        )

    counter = byte_level[0]
    cache = CountCache(spark, str(tmp_path), counter)
    initial_counts = collect_counts(
        [(1, "a b"), (1, "a b"), (2, "a b"), (3, None), (4, ""), (None, "c")], counter
    )
    assert initial_counts == [
        (1, 2, False),
        (1, 2, False),
        (2, 2, False),
        (3, 0, False),
        (4, 0, False),
        (None, 1, False),
    ]
    assert cache.read().count() == 3
    assert collect_counts([(5, "a b"), (6, "d e f")], counter) == [
        (5, 2, True),
        (6, 3, False),
    ]
    assert cache.read().count() == 4
    cache.append(cache.read())
    assert collect_counts([(7, "d e f")], counter) == [(7, 3, True)]
    assert collect_counts([(8, "a b")], TokenCounter(PIECE_FILE)) == [
        (8, len(library.encode("a b")), False)
    ]
