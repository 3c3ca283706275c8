import random
from itertools import count, cycle, islice

from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from earshot.llm.queries import document_pieces, read
from earshot.llm.sentence_pieces import decode_pieces, encode_pieces
from earshot.llm.viterbi import StreamingViterbi
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    tokenizer_file,
    with_conflicting_columns,
)
from tests.support import bag

MODEL = "piece_bpe_32k.model"
SCORES = st.dictionaries(st.text("abc", min_size=1, max_size=4), st.integers(-12, -1))


def reference_bpe_merge(text, priorities):
    symbols = list(text)
    while candidates := [
        i for i in range(len(symbols) - 1) if symbols[i] + symbols[i + 1] in priorities
    ]:
        best = max(candidates, key=lambda i: priorities[symbols[i] + symbols[i + 1]])
        symbols[best : best + 2] = [symbols[best] + symbols[best + 1]]
    return symbols


@given(SCORES, st.text("abc", max_size=60))
def test_unigram_model_finds_highest_scoring_segmentation(scores, text):
    scores = dict.fromkeys("abc", -9) | scores
    best = [0]
    for end in range(1, len(text) + 1):
        best.append(
            max(
                best[start] + scores[text[start:end]]
                for start in range(end)
                if text[start:end] in scores
            )
        )
    pieces = list(StreamingViterbi(scores, by_merges=False).pieces(text))
    assert "".join(pieces) == text and sum(map(scores.get, pieces)) == best[-1]


@settings(max_examples=500)
@given(SCORES, st.text("abcd", max_size=60))
def test_streaming_bpe_matches_full_text_merge(priorities, text):
    assert list(
        StreamingViterbi(priorities, by_merges=True).pieces(text)
    ) == reference_bpe_merge(text, priorities)


def test_emits_pieces_incrementally_from_unbounded_input():
    segmenter = StreamingViterbi(
        {"a": -3, "b": -3, "c": -3, "ab": -1, "bca": -9}, by_merges=False
    )
    chars_read = count()
    char_stream = (character for character, _ in zip(cycle("abc"), chars_read))
    assert list(islice(segmenter.pieces(char_stream), 1000)) == ["ab", "c"] * 500
    assert next(chars_read) <= 1500 + 3 * segmenter.window


def test_token_ids_match_sentencepiece_and_round_trip(spark):
    rng = random.Random(0)
    model = SentencePieceProcessor(model_file=tokenizer_file(MODEL))
    random_texts = ["".join(rng.choices(" ab\n.=-é日😀<s>", k=200)) for _ in range(30)]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        " " * 100,
        "<s></s><unk><0x41>",
        generate_text(rng, 50_000),
    ]
    rows = [*enumerate(texts), (3, "word"), (None, "no id")]
    encoded_df = encode_pieces(
        with_conflicting_columns(corpus(spark, rows)), tokenizer_file(MODEL)
    )

    assert bag(encoded_df) == bag(
        (doc_id, ids := model.encode(text or ""), len(ids), True)
        for doc_id, text in rows
    )
    assert bag(decode_pieces(encoded_df, tokenizer_file(MODEL))) == bag(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_literal_whitespace_marker_reports_failed_round_trip(spark):
    assert (
        not encode_pieces(corpus(spark, [(1, "a▁b")]), tokenizer_file(MODEL))
        .first()
        .round_trip
    )


def test_decodes_null_special_and_out_of_range_ids(spark):
    rows = [(1, None), (2, []), (3, [1, 2]), (4, [None, -1, 10**6]), (5, [258])]
    decoded_df = decode_pieces(
        corpus(spark, rows, "doc_id long, ids array<int>"), tokenizer_file(MODEL)
    )
    assert bag(decoded_df) == bag(
        [(1, ""), (2, ""), (3, ""), (4, "⁇  ⁇  ⁇ "), (5, "�")]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        decode_pieces(
            encode_pieces(corpus(spark, []), tokenizer_file(MODEL)),
            tokenizer_file(MODEL),
        ).collect()
        == []
    )


def test_query_matches_sentencepiece(spark, generated_tables):
    data_dir = str(generated_tables / "sf0.01")
    model = SentencePieceProcessor(model_file=tokenizer_file(MODEL))
    expected = [
        (row.doc_id, model.encode(row.text))
        for row in read(spark, data_dir, "documents").collect()
    ]
    assert bag(document_pieces(spark, data_dir).select("doc_id", "ids")) == bag(
        expected
    )
