"""Test token counts against the ``tokenizers`` and SentencePiece unigram encoders, using the same pieces and scores."""

import random
import struct

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from boothplan.llm import queries
from boothplan.llm.token_counts import UnigramCounter, count_pieces
from tests.comparison import assert_rows, get_physical_plan
from tests.llm.corpora import EDGE_CASE_ROWS

NORMAL, UNKNOWN, BYTE = 1, 2, 6


@pytest.fixture(scope="module")
def count_by_library(tokenizer_dir):
    processor = SentencePieceProcessor(
        model_file=str(tokenizer_dir / queries.COUNTING_VOCABULARY)
    )
    vocabulary = [
        (processor.id_to_piece(piece_id), processor.get_score(piece_id))
        for piece_id in range(len(processor))
    ]
    tokenizer = Tokenizer(Unigram(vocabulary, processor.unk_id(), byte_fallback=True))
    return lambda text: len(tokenizer.encode(processor.normalize(text or "")).ids)


def build_unigram_model(scores: dict[str, float], byte_pieces: bool) -> bytes:
    """Serialize a SentencePiece model with the given pieces, encoding the protobuf fields by hand."""

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        body = b"\x0a%c%b\x15%b\x18%c" % (
            len(text.encode()),
            text.encode(),
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%b" % (len(body), body)

    special_pieces = [
        encode_piece("<unk>", 0, UNKNOWN),
        *(
            encode_piece(f"<0x{byte:02X}>", 0, BYTE)
            for byte in range(256 * byte_pieces)
        ),
    ]
    trainer_spec = b"\x12\x05\x18\x01\x98\x02%c" % byte_pieces
    return b"".join(
        [
            *special_pieces,
            *(encode_piece(text, score, NORMAL) for text, score in scores.items()),
            trainer_spec,
        ]
    )


def test_sample_counts_match_reference_tokenizer(
    spark, sample, sample_texts, count_by_library
):
    counts_df = queries.unigram_token_counts(spark, sample)
    assert_rows(
        counts_df,
        [(doc_id, count_by_library(text)) for doc_id, text in sample_texts.items()],
    )
    assert "Exchange" not in get_physical_plan(counts_df)


def test_edge_case_counts_match_reference_tokenizer(
    odd, tokenizer_dir, count_by_library
):
    path = tokenizer_dir / queries.COUNTING_VOCABULARY
    assert_rows(
        count_pieces(odd, path),
        [(doc_id, count_by_library(text)) for doc_id, text in EDGE_CASE_ROWS],
    )
    assert count_pieces(odd.limit(0), path).isEmpty()


@pytest.mark.parametrize("seed", range(24))
def test_ties_and_unknown_characters_match_sentencepiece(seed):
    rng = random.Random(seed)
    suffix_chars = "abc▁" if seed % 3 == 0 else "abc"
    multichar_pieces = (
        rng.choice("abc▁") + "".join(rng.choices(suffix_chars, k=rng.randint(1, 3)))
        for _ in range(30)
    )
    pieces = ["▁", "a", "b", *multichar_pieces]
    model = build_unigram_model(
        {piece: -len(piece) - (rng.random() < 0.2) for piece in pieces},
        byte_pieces=seed % 2 == 0,
    )
    texts = [
        "".join(rng.choices("aaabbbcc é😀", k=rng.randrange(25))) for _ in range(300)
    ]
    expected = list(
        map(len, SentencePieceProcessor(model_proto=model).encode(texts, num_threads=1))
    )
    assert UnigramCounter(model).count(pa.array(texts)).to_pylist() == expected
    assert UnigramCounter(model).count(pa.array([""])).to_pylist() == [0]
