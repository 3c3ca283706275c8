import random
import struct
import zlib
from itertools import accumulate

import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from earshot.llm.batches import ArrowCache
from earshot.llm.queries import read, stored_tokens
from earshot.llm.token_store import read_token_store, write_token_store
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    tokenizer_file,
    with_conflicting_columns,
)
from tests.support import bag, final_plan

TOKENIZER = "byte_bpe_50k.json"


def expected_token_rows(rows, end_id):
    tokenizer, rows = Tokenizer.from_file(tokenizer_file(TOKENIZER)), sorted(
        rows, key=lambda row: row[0] or -(2**63)
    )
    ids_per_doc = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for _, text in rows
    ]
    offsets = accumulate(map(len, ids_per_doc), initial=0)
    return [
        (doc_id, offset, len(ids), ids)
        for (doc_id, _), offset, ids in zip(rows, offsets, ids_per_doc)
    ]


def test_store_contains_full_text_token_ids_sorted_by_doc_id(spark, tmp_path):
    rng = random.Random(0)
    symbols = [
        " ",
        "  ",
        "\n",
        "\t",
        " ",
        "　",
        "\x85",
        "a",
        "é",
        "я",
        "日",
        "1",
        "'s",
        "!",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(symbols, k=100)) for _ in range(200)),
        generate_text(rng, 50_000),
    ]
    rows = [
        *zip(rng.sample(range(-999, 10**12, 2), len(texts)), texts),
        (8, "twice"),
        (8, "twice"),
        (None, "no id"),
    ]
    documents = with_conflicting_columns(corpus(spark, rows))
    write_token_store(documents, str(tmp_path), tokenizer_file(TOKENIZER), end_id=50256)

    expected = expected_token_rows(rows, 50256)
    assert bag(read_token_store(spark, str(tmp_path))) == bag(expected)
    files = sorted((tmp_path / "documents").glob("*.orc"))
    assert [
        row.doc_id for file in files for row in spark.read.orc(str(file)).collect()
    ] == [row[0] for row in expected]


def test_orc_files_have_stripes_run_length_encoding_row_indexes_and_bloom_filters(
    spark, tmp_path
):
    documents = spark.range(60_000).selectExpr(
        "id AS doc_id", "string(hash(id)) AS text"
    )
    write_token_store(
        documents, str(tmp_path), tokenizer_file(TOKENIZER), end_id=0, stripe_bytes=1024
    )

    apache = spark._jvm.org.apache
    file = next((tmp_path / "documents").glob("*.orc"))
    options = apache.orc.OrcFile.readerOptions(spark._jsc.hadoopConfiguration())
    reader = apache.orc.OrcFile.createReader(apache.hadoop.fs.Path(str(file)), options)
    footer = reader.rows().readStripeFooter(reader.getStripes()[0])
    id_streams = {
        stream.getKind().name()
        for stream in footer.getStreamsList()
        if stream.getColumn() == 1
    }
    assert (
        len(reader.getStripes()) > 1
        and {"ROW_INDEX", "BLOOM_FILTER_UTF8"} <= id_streams
    )
    assert (
        footer.getColumns(footer.getColumnsCount() - 1).getKind().name() == "DIRECT_V2"
    )
    assert "EqualTo(doc_id,77)" in final_plan(
        read_token_store(spark, str(tmp_path)).filter("doc_id = 77")
    )


def test_empty_input_writes_empty_store_that_is_not_overwritten(spark, tmp_path):
    write_token_store(
        corpus(spark, []), str(tmp_path), tokenizer_file(TOKENIZER), end_id=0
    )
    assert read_token_store(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(
            corpus(spark, []), str(tmp_path), tokenizer_file(TOKENIZER), end_id=0
        )


def test_rejects_non_byte_level_tokenizer(spark, tmp_path):
    with pytest.raises(ValueError, match="byte-level"):
        write_token_store(
            corpus(spark, []),
            str(tmp_path),
            tokenizer_file("word_bpe_49k.json"),
            end_id=0,
        )


def test_query_reports_checksums_of_stored_tokens(spark, generated_tables):
    data_dir = str(generated_tables / "sf0.001")
    rows = [
        (row.doc_id, row.text) for row in read(spark, data_dir, "documents").collect()
    ]
    expected = [
        (*metadata, zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for *metadata, ids in expected_token_rows(rows, 0)
    ]
    assert bag(stored_tokens(spark, data_dir)) == bag(expected)


def test_full_cache_evicts_newest_keys_and_returns_correct_values():
    cache_misses = []
    cache = ArrowCache(
        lambda keys: cache_misses.extend(keys) or [key * 2 for key in keys], capacity=4
    )
    assert cache([0, 1, 2, 3, 4]) == cache([0, 1, 2, 3, 4]) == [0, 2, 4, 6, 8]
    assert cache_misses == [0, 1, 2, 3, 4, 3, 4]
