import random
import zlib
from collections import Counter, defaultdict
from itertools import count

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedmill.frames import create_local_df
from feedmill.llm import jobs
from feedmill.llm.packing import OpenWindows, Piece, assemble_sequences, pack_documents
from feedmill.llm.tokenizing import TextEncoder, tokenize_documents
from tests.llm.support import EDGE_CASE_ROWS, read_rows
from tests.support import rows


def make_reference_encoder(path):
    tokenizer = Tokenizer.from_file(str(path))

    def encode(text: str | None) -> bytes:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return np.array([*ids, 1], "<u4").tobytes()

    return encode


def reassemble_pieces(pieces_df, capacity: int) -> tuple[dict, dict]:
    """Rebuild token IDs per document and per sequence, asserting that pieces are contiguous."""
    documents = defaultdict(bytes)
    sequences = defaultdict(bytes)
    pieces = pieces_df.collect()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (4 * piece.start, 4 * piece.length) == (
            len(documents[piece.doc_id]),
            len(piece.ids),
        )
        documents[piece.doc_id] += piece.ids
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert 4 * piece.offset == len(sequences[piece.sequence_id])
        assert 4 * piece.doc_tokens == len(documents[piece.doc_id])
        assert piece.offset + piece.length <= capacity
        sequences[piece.sequence_id] += piece.ids
    return documents, sequences


def make_pieces(*lengths: int) -> list[Piece]:
    return [
        Piece(i, size, 0, memoryview(bytes(4 * size))) for i, size in enumerate(lengths)
    ]


def get_piece_lengths(windows) -> list[list[int]]:
    return [[piece.length for piece in window.pieces] for window in windows]


def test_packer_uses_best_fit_and_evicts_fullest_window():
    packer = OpenWindows(capacity=10, limit=2, max_padding=10, sequence_ids=count())
    assert get_piece_lengths(packer.place(make_pieces(5, 7, 2))) == []
    assert get_piece_lengths(packer.windows) == [[7, 2], [5]]
    assert get_piece_lengths(packer.place(make_pieces(6))) == [[7, 2]]
    assert get_piece_lengths(packer.windows) == [[6], [5]]


def test_packer_splits_document_to_stay_within_max_padding():
    packer = OpenWindows(capacity=10, limit=2, max_padding=1, sequence_ids=count())
    assert get_piece_lengths(packer.place(make_pieces(7, 6, 8))) == [[7, 3]]
    assert get_piece_lengths(packer.merge()) == [[6, 4], [1]]


@pytest.mark.parametrize(("open_windows", "max_padding"), [(1, 0), (8, 2)])
def test_packs_each_token_once_with_at_most_one_short_sequence(
    spark, open_windows, max_padding
):
    rng = random.Random(open_windows)
    sizes = [
        1,
        63,
        64,
        65,
        128,
        1000,
        *[33] * 40,
        *(rng.randint(1, 90) for _ in range(400)),
    ]
    documents = {doc_id: rng.randbytes(4 * size) for doc_id, size in enumerate(sizes)}
    empty_documents = [(-1, None), (-2, b"")]
    tokenized_df = create_local_df(
        spark, [*documents.items(), *empty_documents], "doc_id long, ids binary"
    )
    pieces_df = pack_documents(
        tokenized_df.repartition(5), 64, open_windows, max_padding
    )
    reassembled, sequences = reassemble_pieces(pieces_df, 64)
    assert reassembled == documents
    assert sum(len(ids) < 4 * (64 - max_padding) for ids in sequences.values()) <= 1
    assert dict(rows(assemble_sequences(pieces_df), "sequence_id", "ids")) == sequences


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_token_ids_match_reference_tokenizer(
    odd_documents, tokenizer_dir, name, by_word
):
    reference_encode = make_reference_encoder(tokenizer_dir / name)
    tokenized_df = tokenize_documents(
        odd_documents, TextEncoder(tokenizer_dir / name, 1, by_word)
    )
    expected = Counter(
        (doc_id, reference_encode(text)) for doc_id, text in EDGE_CASE_ROWS
    )
    assert Counter(rows(tokenized_df, "doc_id", "ids")) == expected


def test_packs_duplicate_rows_and_null_doc_ids(
    odd_documents, no_documents, tokenizer_dir
):
    reference_encode = make_reference_encoder(tokenizer_dir / "word_bpe_49k.json")
    expected = Counter()
    for doc_id, text in EDGE_CASE_ROWS:
        expected[doc_id] += len(reference_encode(text)) // 4
    pieces_df = jobs.tokenize_and_pack(odd_documents)
    assert dict(rows(pieces_df.groupBy("doc_id").sum("length"))) == expected
    assert rows(jobs.tokenize_and_pack(no_documents)) == []


def test_job_packs_corpus_with_low_padding(spark, data_dir, tokenizer_dir):
    reference_encode = make_reference_encoder(tokenizer_dir / "word_bpe_49k.json")
    documents = read_rows(data_dir, "documents", "doc_id", "text")
    ids_by_doc = {doc_id: reference_encode(text) for doc_id, text in documents}
    pieces = jobs.pack_training_sequences(spark, data_dir).collect()
    for piece in pieces:
        expected_ids = ids_by_doc[piece.doc_id][4 * piece.start :][: 4 * piece.length]
        assert piece.ids_crc32 == zlib.crc32(expected_ids)
    total_tokens = sum(piece.length for piece in pieces)
    assert 4 * total_tokens == sum(map(len, ids_by_doc.values()))
    assert total_tokens > 0.995 * 2048 * len({piece.sequence_id for piece in pieces})
