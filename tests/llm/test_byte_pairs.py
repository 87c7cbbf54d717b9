import codecs
import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from feedmill.frames import create_local_df
from feedmill.llm import jobs
from feedmill.llm.byte_pairs import (
    StreamDecoder,
    decode_documents,
    encode_and_decode,
    encode_documents,
)
from feedmill.llm.merge_transducer import MergeTransducer, Vocabulary
from feedmill.llm.text_pieces import SPLIT_PATTERN, split_texts
from tests.llm.support import EDGE_CASE_ROWS, read_rows
from tests.support import rows

BYTE_VOCABULARY = {bytes([byte]): byte for byte in range(256)}
UTF8_BOUNDARY_BYTES = b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xff"
FRAGMENTS = [
    *"''   stmdrvleS1²é日🙂.\n\t\0\x1f\x85\xa0\u2003\u0301",
    "'re",
    "'ve",
    "'ll",
    "'s",
]


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def vocabulary(request, tokenizer_dir):
    return Vocabulary.read(tokenizer_dir / request.param)


def make_reference_encoder(vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=vocabulary.ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


def test_edge_case_encoding_matches_tiktoken_and_round_trips(odd_documents, vocabulary):
    reference_encode = make_reference_encoder(vocabulary)
    round_trip_df = decode_documents(
        encode_documents(odd_documents, vocabulary), vocabulary
    )
    actual = rows(round_trip_df, "text", "ids", "n_tokens", "decoded", "kept")
    assert len(actual) == len(EDGE_CASE_ROWS)
    for text, ids, n_tokens, decoded, passthrough in actual:
        assert (ids, 4 * n_tokens) == (reference_encode(text), len(ids))
        assert (decoded, passthrough) == (text or "", "theirs")
    single_pass_df = encode_and_decode(odd_documents, vocabulary)
    assert rows(single_pass_df, "text", "ids", "n_tokens", "decoded", "kept") == actual


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join)))
def test_split_texts_matches_regex_findall(texts):
    expected = [
        [match.encode() for match in regex.findall(SPLIT_PATTERN, text)]
        for text in texts
    ]
    assert split_texts(pa.array(texts, pa.string())).to_pylist() == expected


def test_custom_split_pattern_returns_full_matches():
    pieces = split_texts(pa.array(["", "12345 é"]), r"(\p{N}){1,3}|\P{N}+")
    assert pieces.to_pylist() == [[], [b"123", b"45", " é".encode()]]


def test_batch_of_empty_texts_has_no_token_ids(spark):
    texts_df = create_local_df(spark, [("",), (None,)], "text string").coalesce(1)
    result_df = encode_and_decode(texts_df, Vocabulary(BYTE_VOCABULARY))
    assert rows(result_df, "ids", "n_tokens", "decoded") == [(b"", 0, "")] * 2


@pytest.mark.parametrize("max_transitions", [50, 20_000])
def test_batch_encoding_matches_tiktoken_for_any_transition_limit(
    vocabulary, max_transitions
):
    rng = random.Random(0)
    reference_encode = make_reference_encoder(vocabulary)
    lengths = [5000, *rng.choices(range(30), k=2000)]
    pieces = ["".join(rng.choices("etaoinsh", k=length)) for length in lengths]
    actual = MergeTransducer(vocabulary, max_transitions).encode_each(
        pa.array(pieces, pa.binary())
    )
    assert actual.to_pylist() == list(map(reference_encode, pieces))


@pytest.mark.parametrize("seed", range(25))
def test_transducer_matches_tiktoken_on_random_vocabularies(seed):
    rng = random.Random(seed)
    ranks = dict(BYTE_VOCABULARY)
    while len(ranks) < 290:
        encoding = tiktoken.Encoding(
            "own", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
        )
        ids = encoding.encode_ordinary("".join(rng.choices("aabc", k=60)))
        position = rng.randrange(len(ids) - 1)
        ranks.setdefault(
            encoding.decode_bytes(ids[position : position + 2]), len(ranks)
        )
    vocabulary = Vocabulary(ranks)
    transducer = MergeTransducer(vocabulary, max_transitions=50)
    reference_encode = make_reference_encoder(vocabulary, ".+")
    for length in range(200):
        text = "".join(
            rng.choices(rng.choice(["a", "ab", "aaab", "abc"]), k=length % 50)
        )
        assert transducer.encode(text.encode()) == reference_encode(text)


@pytest.mark.parametrize("unit", [b"a", b"=", b"ab", b"0", b"thetion", "é".encode()])
def test_transducer_buffer_does_not_grow_with_input(vocabulary, unit):
    transducer = MergeTransducer(vocabulary)
    state = None
    buffer_sizes = []
    for byte in unit * 600:
        state, _ = transducer.advance(state, byte)
        buffer_sizes.append(len(state[0][0]))
    assert max(buffer_sizes) == max(buffer_sizes[: len(buffer_sizes) // 2]) < 10


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(UTF8_BOUNDARY_BYTES))))
def test_stream_decoding_is_independent_of_chunk_boundaries(chunks):
    decoder = StreamDecoder(Vocabulary(BYTE_VOCABULARY))
    streamed = (
        "".join(decoder.feed(np.array(ids, int)) for ids in chunks) + decoder.finish()
    )
    assert streamed == codecs.decode(bytes(sum(chunks, [])), errors="replace")


def test_stream_decoder_emits_character_on_its_last_byte():
    decoder = StreamDecoder(Vocabulary(BYTE_VOCABULARY))
    assert [decoder.feed([byte]) for byte in "a🙂é".encode()] == [
        "a",
        "",
        "",
        "",
        "🙂",
        "",
        "é",
    ]


def test_handles_null_ids_unknown_ids_and_empty_input(spark, no_documents):
    ids = [(None,), (np.array([104, 99_999, 0xC3], "<u4").tobytes(),)]
    decoded_df = decode_documents(
        create_local_df(spark, ids, "ids binary"), Vocabulary(BYTE_VOCABULARY)
    )
    assert rows(decoded_df, "decoded") == [("",), ("h��",)]
    assert (
        rows(encode_documents(no_documents, Vocabulary(BYTE_VOCABULARY)), "ids") == []
    )


def test_rejects_vocabulary_with_token_unreachable_by_merges():
    with pytest.raises(ValueError, match="no merge"):
        Vocabulary(BYTE_VOCABULARY | {b"abc": 256})


def test_job_digests_match_tiktoken_output(spark, data_dir, tokenizer_dir):
    reference_encode = make_reference_encoder(
        Vocabulary.read(tokenizer_dir / "byte_bpe_50k.tiktoken")
    )
    expected = [
        (
            doc_id,
            len(ids) // 4,
            sha256(ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in read_rows(data_dir, "documents", "doc_id", "text")
        for ids in [reference_encode(text)]
    ]
    assert rows(jobs.byte_pair_round_trip(spark, data_dir)) == sorted(expected)
