import corpus_pipeline
from earshot.llm.__main__ import main


def test_query_writes_parquet_output(spark, generated_tables, tmp_path):
    data_dir = generated_tables / "sf0.001"
    output_path = str(tmp_path / "licenses")
    main(["document_licenses", "--data-dir", str(data_dir), "--output", output_path])
    assert (
        spark.read.parquet(output_path).count()
        == spark.read.parquet(f"{data_dir}/documents.parquet").count()
    )


def test_pipeline_writes_token_ids(spark, generated_tables, tmp_path):
    corpus_pipeline.main([str(generated_tables / "sf0.001"), str(tmp_path / "ids")])
    encoded = spark.read.parquet(str(tmp_path / "ids")).collect()
    assert encoded and all(
        row.round_trip and row.n_tokens == len(row.ids) for row in encoded
    )
